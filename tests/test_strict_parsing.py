"""Messages and timeline entries are read only if they are valid JSON as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from techpulse.functions.codecs import decode_value
from techpulse.functions.times import format_utc, parse_iso_timestamp
from techpulse.operators.timeline import parse_timeline

EVENT = '{"event_id":"x","text_content":"a }] b"}'
READABLE = [EVENT, f" {EVENT}\n", '{"event_id":"x","repo_name":{"a":[{"b":1}]}}']
UNREADABLE = [EVENT + rest for rest in (" junk", EVENT, "," + EVENT, "]", "}", "] {}", "] []", '] [{"a":1}', "}]", '],"x":1', "]}", '},{"v":1')]
UNREADABLE += ["{'event_id':'x'}", EVENT[:-3], "null", "[]", f"[{EVENT}]", "5", "", '"s"', None]


def test_only_whole_json_objects_are_decoded(spark):
    values = READABLE + UNREADABLE
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string").withColumn("event", decode_value("v")).collect()
    assert [r.v for r in rows if r.event is not None] == READABLE
    assert {r.event.event_id for r in rows if r.event is not None} == {"x"}


def entry(count: str, rest: str = "") -> str:
    return '{"timestamp":"2026-03-02T00:00:00Z","ai_event_count":%s,"batch_id":1}%s' % (count, rest)


def test_timeline_skips_what_is_not_a_whole_number_or_object(spark):
    kept = [entry("7"), entry('"7"'), entry("99999999999"), '{"timestamp":"2026-03-02T00:00:00Z"}']
    skipped = [entry("7.0"), entry("7.5"), entry('"7\\n"'), entry("null"), f"[{entry('7')}]", '{"timestamp":"2026-03-02T00:00:00Z\\n"}']
    skipped += [entry("7", rest) for rest in (" junk", "]", "}", "] {}", ",{}")]
    entries = spark.createDataFrame([(1, i, e) for i, e in enumerate(kept + skipped)], "run_id bigint, write_seq bigint, entry string")
    assert {r.write_seq: r.ai_event_count for r in parse_timeline(entries).collect()} == {0: 7, 1: 7, 2: 99999999999, 3: 0}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_in_the_repeated_hour(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(format_utc(F.timestamp_seconds(F.lit(1730615400)), "yyyy-MM-dd HH:mm").alias("text"),
                                    parse_iso_timestamp(F.lit("2024-11-03T06:30:00Z\n")).alias("time")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.text, row.time) == ("2024-11-03 06:30", None)
