"""Raw-event ingest on hand-made events: text extraction, flattening,
filtering and first-occurrence deduplication. The events are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from techpulse.operators import ingest
from techpulse.schemas import RAW_EVENT
from techpulse.sources import messages as msg
from techpulse.sources.raw_events import read_raw_event_pages

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT)


_OWN_ID = object()


def event(i, etype, payload, repo=("o/r",), actor=("u",), poll=0, fetched=T0, eid=_OWN_ID):
    return (str(i) if eid is _OWN_ID else eid, etype,
            None if actor is None else (1, actor[0]),
            None if repo is None else (2, repo[0]),
            "2026-03-02T00:00:00Z", payload, poll, i, fetched)


def payload(commits=None, description=None, pr=None):
    return (None, commits, description, pr)


def test_text_by_type(spark):
    rows = [
        event(0, "PushEvent", payload(commits=[("s", "a"), ("s", ""), ("s", None), ("s", "b")])),
        event(1, "PushEvent", payload()),
        event(2, "CreateEvent", payload(description=None)),
        event(3, "PullRequestEvent", payload(pr=("t", None))),
        event(4, "WatchEvent", payload(description="d")),
        event(5, "WatchEvent", None, repo=None),
        event(6, "CreateEvent", payload(description="  ")),
        event(7, None, payload(description="d")),
    ]
    got = {r.id: r.text_content for r in ingest.with_event_text(raw(spark, rows)).collect()}
    assert got == {"0": "o/r a b", "1": "o/r", "2": "o/r", "3": "o/r t", "4": "o/r", "5": "",
                   "6": "o/r   ", "7": "o/r"}


def test_normalize_missing_structs(spark):
    rows = [event(0, "PushEvent", None, repo=None, actor=None), event(1, "PushEvent", None, repo=(None,))]
    flat = {r.event_id: r for r in ingest.normalize_events(raw(spark, rows)).collect()}
    assert flat["0"].repo_name == "" and flat["0"].actor_login == ""
    assert flat["1"].repo_name is None
    assert flat["0"].collected_at == T0


def test_filters_and_first_occurrence(spark):
    later = T0 + dt.timedelta(minutes=5)
    rows = [
        event(0, "PushEvent", None, eid="x", poll=2, fetched=later),
        event(1, "PushEvent", None, eid="x", poll=1),
        event(2, "pushevent", None, eid="y"),
        event(3, "WatchEvent", None, eid=""),
        event(4, "WatchEvent", None, eid=None),
        event(5, "IssuesEvent", None, eid="z"),
        event(6, "CreateEvent", None, eid="w"),
    ]
    df = raw(spark, rows)
    firsts = {r.id: r for r in ingest.first_occurrences(df).collect()}
    assert set(firsts) == {"x", "w"}
    assert (firsts["x"].poll_id, firsts["x"].copies) == (1, 2)
    per_poll = {r.poll_id: r.new_events for r in ingest.new_events_per_poll(df).collect()}
    assert per_poll == {0: 1, 1: 1, 2: 0}
    flat = ingest.ingest_events(df).collect()
    assert sorted(r.event_id for r in flat) == ["w", "x"]
    assert [r.collected_at for r in flat if r.event_id == "x"] == [T0]


def test_messages_round_trip(spark):
    rows = [("1", "PushEvent", "o/ä", None, "2026-03-02T00:00:00Z", "c", "o/ä text 😀"),
            ("2", None, "", "u", None, None, None)]
    df = spark.createDataFrame(rows, "event_id string, event_type string, repo_name string, actor_login string,"
                                     " created_at string, collected_at string, text_content string")
    encoded = msg.encode_messages(df)
    keys = sorted((r.key or b"") for r in encoded.collect())
    assert keys == [b"", "o/ä".encode()]
    values = [json.loads(bytes(r.value).decode()) for r in encoded.collect()]
    assert all(len(v) == 7 for v in values)
    decoded = msg.decode_messages(encoded.withColumn("partition", encoded.key).withColumn("offset", encoded.key),
                                  keep=()).collect()
    assert sorted(tuple(r) for r in decoded) == sorted(tuple(r) for r in rows)


def test_json_pages(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    page = [{"id": "1", "type": "PushEvent", "repo": {"id": 3, "name": "o/r"},
             "payload": {"commits": [{"sha": "s", "message": "add rag"}]}, "extra": 1}]
    # Made-up page with a byte-order mark, as saved by some tools.
    with open(os.path.join(folder, "page.json"), "w", encoding="utf-8-sig") as fh:
        json.dump(page, fh)
    with open(os.path.join(folder, "broken.json"), "w") as fh:
        fh.write('[{"id": "2", ')
    rows = read_raw_event_pages(spark, folder).collect()
    assert [r.id for r in rows] == ["1"]
    assert rows[0].payload.commits[0].message == "add rag"


def test_saved_events_json_array(spark, tmp_path):
    from techpulse.schemas import FLAT_FIELDS
    from techpulse.sources.landed import read_landed_json
    # Made up for the test, one per rule of the reader: every field given, a missing and a null
    # field, a field the schema does not know, and characters written as escapes.
    events = [
        {name: f"{name}-1" for name in FLAT_FIELDS},
        {"event_id": "2", "repo_name": None, "text_content": "line\none"},
        {"event_id": "3", "stars": 5, "text_content": "caf\u00e9 \u65e5\u672c"},
    ]
    path = tmp_path / "saved.json"
    path.write_text(json.dumps(events, indent=2), encoding="utf-8-sig")
    rows = {r.event_id: r for r in read_landed_json(spark, str(path)).collect()}
    assert rows["event_id-1"].asDict() == events[0]
    assert (rows["2"].repo_name, rows["2"].created_at, rows["2"].text_content) == (None, None, "line\none")
    assert rows["3"].text_content == "caf\u00e9 \u65e5\u672c" and "stars" not in rows["3"]


def test_kafka_frames(spark):
    df = spark.createDataFrame([("1", "PushEvent", "o/r", "u", None, None, "t")],
                               "event_id string, event_type string, repo_name string, actor_login string,"
                               " created_at string, collected_at string, text_content string")
    frame = msg.kafka_frame(msg.encode_messages(df), "topic-a")
    assert frame.columns == ["key", "value", "topic"]
    assert frame.first().topic == "topic-a"
    opts = msg.kafka_sink_options("broker:9092", "topic-a")
    assert opts["kafka.retries"] == "5" and opts["kafka.linger.ms"] == "200" and opts["topic"] == "topic-a"


def test_kafka_source_explains_a_missing_connector(spark):
    import pytest
    try:
        df = msg.kafka_source(spark, "localhost:1", "t")
    except RuntimeError as error:
        assert "spark-sql-kafka" in str(error)
    else:
        assert df.isStreaming
        pytest.skip("the Kafka connector is installed")
