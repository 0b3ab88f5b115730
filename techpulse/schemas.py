"""Declared schemas of every stored form. No job infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# A raw event as fetched from the public activity API, one row per row of a page.
RAW_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
    ])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("created_at", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("action", T.StringType()),
        T.StructField("commits", T.ArrayType(T.StructType([
            T.StructField("sha", T.StringType()),
            T.StructField("message", T.StringType()),
        ]))),
        T.StructField("description", T.StringType()),
        T.StructField("pull_request", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("body", T.StringType()),
        ])),
    ])),
    T.StructField("poll_id", T.LongType()),
    T.StructField("poll_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FLAT_FIELDS = ["event_id", "event_type", "repo_name", "actor_login",
               "created_at", "collected_at", "text_content"]

# A flat event: seven nullable strings, the payload of one keyed message.
FLAT_EVENT = T.StructType([T.StructField(name, T.StringType()) for name in FLAT_FIELDS])

# A flat event as produced by ingest, with the collection time still typed.
INGESTED_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("text_content", T.StringType()),
])

# A row of the message log, in the shape a Kafka source yields.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One emitted group of the streaming metrics job, as stored in the update log.
WINDOW_UPDATE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("matched_keyword", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("repos", T.ArrayType(T.StringType())),
])

# One stored timeline snapshot, as JSON text.
TIMELINE_ENTRY = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("write_seq", T.LongType()),
    T.StructField("entry", T.StringType()),
])

# One saved response of the activity API.
API_PAGE = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Named vocabularies for matching.
TERM_LIST = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

# The update log flattened for CSV: the repository list becomes one JSON text.
WINDOW_UPDATE_CSV = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("matched_keyword", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("repos_text", T.StringType()),
])
