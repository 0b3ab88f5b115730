"""techpulse: technology-mention analytics over software-development activity, on Spark.

The library turns repository activity (raw API events, keyed message logs or
saved flat events) into a mention fact table -- one row per (event, vocabulary
term found in its text) -- and derives windowed counts, leaderboards, running
totals, an activity timeline and dashboard figures from it. Every step is a
DataFrame transform, so the same code runs as a batch backfill or inside
Structured Streaming.

Layout:

- ``functions``: column expressions (text cleaning, term matching, time
  parsing, JSON codecs).
- ``sources``: declared schemas and readers/writers for every stored form.
- ``operators``: DataFrame -> DataFrame transforms for each stage.
- ``plans``: whole jobs of the form ``job(spark, data_dir) -> DataFrame`` that
  read the stored tables and compose the operators.
- ``streaming``: the continuous ingest and metrics jobs.
"""

__version__ = "0.1.0"
