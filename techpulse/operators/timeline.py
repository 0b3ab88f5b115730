"""The activity timeline: stored JSON snapshots, parsed and ordered.

Entries are parsed with Spark's variant type, which keeps the JSON type of
each field, so an integer count, a numeric string, a fraction, a JSON null and
a missing field can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from techpulse.functions.codecs import ends_with_value
from techpulse.functions.times import last_update_text, parse_iso_timestamp

TIMELINE_CAP = 1000
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _count_value(doc: Column) -> Column:
    """The snapshot's count: a JSON integer, a string of decimal digits, or 0
    when the field is missing; null (entry skipped) for a JSON null, other
    text, a fraction or any other JSON type."""
    field = F.try_variant_get(doc, "$.ai_event_count", "variant")
    kind = F.schema_of_variant(field)
    as_text = F.try_variant_get(field, "$", "string")
    return (F.when(field.isNull(), F.lit(0).cast("long"))
            .when(kind.isin(_INTEGER_TYPES), F.try_variant_get(field, "$", "bigint"))
            .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint")))


def decode_entries(entries: DataFrame) -> DataFrame:
    """Every snapshot entry with its ``timestamp`` (UTC), ``ai_event_count`` and
    ``batch_id``, and whether it is ``readable``: a JSON object with a parseable
    timestamp and a readable count."""
    # Wrapped, text after the object makes the entry unreadable instead of being left unread.
    wrapped = F.try_parse_json(F.concat(F.lit("["), "entry", F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull() & ends_with_value(F.col("entry"))
    doc = F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))
    parsed = entries.select(
        "run_id", "write_seq",
        F.schema_of_variant(doc).alias("_kind"),
        parse_iso_timestamp(F.try_variant_get(doc, "$.timestamp", "string")).alias("timestamp"),
        _count_value(doc).alias("ai_event_count"),
        F.try_variant_get(doc, "$.batch_id", "bigint").alias("batch_id"),
    )
    readable = F.col("_kind").startswith("OBJECT") & F.col("timestamp").isNotNull() & F.col("ai_event_count").isNotNull()
    return parsed.withColumn("readable", F.coalesce(readable, F.lit(False))).drop("_kind")


def parse_timeline(entries: DataFrame) -> DataFrame:
    """The readable snapshot entries, decoded."""
    return decode_entries(entries).filter("readable").drop("readable")


def retain_newest(entries: DataFrame, cap: int = TIMELINE_CAP) -> DataFrame:
    """Per run, the ``cap`` entries with the greatest ``write_seq``, unchanged.

    The group limit runs partially before the shuffle, so no task ever holds
    more than ``cap`` rows per run per input partition."""
    w = Window.partitionBy("run_id").orderBy(F.desc("write_seq"))
    return (entries.withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") <= cap).drop("_n"))


def recent_timeline(entries: DataFrame, n: int = TIMELINE_CAP) -> DataFrame:
    """Per run: the newest ``n`` entries (unreadable ones use up a slot), parsed,
    with ``position`` = rank by timestamp then write order."""
    parsed = parse_timeline(retain_newest(entries, n))
    w = Window.partitionBy("run_id").orderBy("timestamp", "write_seq")
    return parsed.select("run_id", F.row_number().over(w).alias("position"), "write_seq", "timestamp",
                         "ai_event_count", "batch_id")


def latest_snapshot(entries: DataFrame, n: int = TIMELINE_CAP) -> DataFrame:
    """Per run present in ``entries``: count and time of its latest parsed
    snapshot, or 0 and null when it has none."""
    runs = entries.select("run_id").distinct()
    latest = (recent_timeline(entries, n).groupBy("run_id")
              .agg(F.max_by(F.struct("ai_event_count", "timestamp"), "position").alias("last")))
    return (runs.join(latest, "run_id", "left")
            .select("run_id", F.coalesce("last.ai_event_count", F.lit(0)).cast("long").alias("latest_count"),
                    F.col("last.timestamp").alias("last_time")))


def format_last_update(latest: DataFrame) -> DataFrame:
    """``yyyy-MM-dd HH:mm:ss UTC`` of each run's latest snapshot, or ``-``."""
    return latest.select("run_id", last_update_text("last_time").alias("last_update"))


def activity_series(recent: DataFrame) -> DataFrame:
    """The (time, count) series behind the activity chart, one point per snapshot."""
    return recent.select("run_id", "position", "timestamp", "ai_event_count")
