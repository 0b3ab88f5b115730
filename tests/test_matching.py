"""Text cleaning and vocabulary matching on hand-made events.

The events are made up for the test; each row checks one rule of the
searchable text: substrings, nested terms, one match per event, which
characters cleaning keeps, and null handling.
"""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from techpulse.functions.text import clean_repo, clean_text
from techpulse.operators import mentions as m
from techpulse.schemas import FLAT_EVENT

# The default vocabulary in its standard order.
VOCABULARY = [
    "chatgpt", "llm", "langchain", "rag", "gemini", "claude", "openai", "ai agent", "vector database", "gpt",
    "llama", "mistral", "huggingface", "transformer", "embedding", "fine-tune", "fine tuning",
    "prompt engineering", "anthropic", "stable diffusion", "pinecone", "chroma", "weaviate", "ollama",
    "autogen", "crewai", "rlhf", "diffusion model", "machine learning", "deep learning", "neural network",
    "generative ai", "copilot",
]

CASES = [
    ("storage fulfillment", "a/b", ["llm", "rag"]),
    ("autogenerated", "a/b", ["autogen"]),
    ("ChatGPT on Ollama", "a/b", ["chatgpt", "gpt", "llama", "ollama"]),
    ("llm llm LLM", "a/b", ["llm"]),
    ("machine_learning", "a/b", ["machine learning"]),
    ("machine-learning", "a/b", []),
    ("machine, learning", "a/b", []),
    ("machine\nlearning", "a/b", []),
    ("fine-tuning", "a/b", []),
    ("my ai", "agent/x", ["ai agent"]),
    ("x", "machine/learning", []),
    ("machine/learning x", "machine/learning", ["machine learning"]),
    ("", "x/llm", ["llm"]),
    (None, "x/llm", []),
    ("deep\x0blearning", "a/b", []),
    ("GPT-4o!", "a/b", ["gpt"]),
]


def events(spark, rows):
    data = [(f"e{i}", "PushEvent", repo, "u", "2026-03-02T00:00:00Z", None, text)
            for i, (text, repo, _) in enumerate(rows)]
    return spark.createDataFrame(data, FLAT_EVENT)


def test_matching_rules(spark):
    matched = m.match_keywords(m.clean_events(events(spark, CASES)), VOCABULARY)
    got = {r.event_id: r.matched_terms for r in matched.collect()}
    for i, (_, _, expected) in enumerate(CASES):
        assert got[f"e{i}"] == expected, CASES[i]


def test_mentions_equal_exploded_terms(spark):
    cleaned = m.clean_events(events(spark, CASES))
    exploded = m.explode_mentions(m.match_keywords(cleaned, VOCABULARY))
    direct = m.mentions(events(spark, CASES), VOCABULARY)
    key = ["event_id", "matched_keyword"]
    assert sorted(exploded.select(*key).collect()) == sorted(direct.select(*key).collect())


def test_cleaning_keeps_length_and_lower_case(spark):
    # Made-up text with a capital dotted I, full-width letters, an emoji,
    # tabs and a vertical tab.
    text = "İstanbul ＡＢ x\U0001F600y\tz\x0bQ_R"
    row = spark.createDataFrame([(text,)], "t string").select(
        clean_text("t").alias("c"), F.lower("t").alias("low"), clean_repo(F.lit("Owner/Repo.io")).alias("r")).first()
    assert len(row.c) == len(row.low)
    assert row.c == row.c.lower()
    assert row.c.startswith("i stanbul ")
    assert "\t" in row.c and "\x0b" in row.c
    assert row.r == "owner/repo io"


def test_null_text_hides_repository_terms(spark):
    df = m.clean_events(events(spark, [(None, "x/llm", [])]))
    assert df.first().combined is None


def test_bad_times_are_dropped_without_failing(spark):
    rows = [("a", "r", t) for t in ["2026-03-02T01:02:03Z", "2026-03-02T01:02:03.5+01:00", "2026-03-02T01:02:03",
                                    "not-a-time", "", None, "2026-13-45T99:00:00Z", "2026-03-02"]]
    df = spark.createDataFrame(rows, "event_id string, repo_name string, created_at string")
    times = sorted(str(r.event_time) for r in m.with_event_time(df).collect())
    assert times == ["2026-03-02 00:02:03.500000", "2026-03-02 01:02:03", "2026-03-02 01:02:03"]


def python_model(text, repo, terms):
    """Independent model of the matching rule."""
    if text is None or repo is None:
        return []
    keep_text = set("abcdefghijklmnopqrstuvwxyz0123456789-") | set(" \t\n\x0b\x0c\r")

    def clean(s, keep):
        return "".join(ch if ch in keep else " " for ch in s.lower())

    combined = clean(text, keep_text) + " " + clean(repo, keep_text | {"/"})
    return [t for t in terms if t in combined]


ALPHABET = st.sampled_from(list("abcdeilmnoprstgu -_/.,\tXYZ") + ["LLM", "rag", "gpt", "chat", "ai ", "agent"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.lists(ALPHABET, max_size=12).map("".join),
                          st.lists(ALPHABET, max_size=6).map("".join)), min_size=1, max_size=20))
def test_matching_agrees_with_python_model(spark, rows):
    df = events(spark, [(t, r, None) for t, r in rows])
    got = {r.event_id: r.matched_terms for r in m.match_keywords(m.clean_events(df), VOCABULARY).collect()}
    for i, (t, r) in enumerate(rows):
        assert got[f"e{i}"] == python_model(t, r, VOCABULARY)


@pytest.mark.parametrize("terms", [[], ["rag"]])
def test_small_vocabularies(spark, terms):
    rows = [("storage", "a/b", None)]
    got = m.mentions(events(spark, rows), terms).select("matched_keyword").collect()
    assert [r.matched_keyword for r in got] == terms


def test_long_vocabularies_match_alike(spark):
    """Ten thousand terms, of which many overlap, are found in one pass."""
    draw = random.Random(3)
    terms = ["".join(draw.choices("abc-", k=draw.randint(1, 9))) for _ in range(10_000)]
    rows = [("".join(draw.choices("abc- d", k=draw.randint(0, 60))), f"a/{i}", None) for i in range(40)] + [(None, "abc/abc", None)]
    cleaned = m.clean_events(events(spark, rows))
    expected = {f"e{i}": python_model(text, repo, dict.fromkeys(terms)) for i, (text, repo, _) in enumerate(rows)}
    assert {r.event_id: r.matched_terms for r in m.match_keywords(cleaned, terms).collect()} == expected
    assert m.mentions(events(spark, rows), terms).count() == sum(map(len, expected.values()))
