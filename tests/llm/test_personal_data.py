"""The personal data and keys in these texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from pyspark.sql import functions as F

from techpulse.llm.personal_data import (
    all_spans, describe, find_personal_data, fit_classifier, further_spans, learn_classifier, masked, passes_luhn, rule_spans)

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
KEY = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"


def plain_search(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split(".")) or kind == 3 and 10 <= len(digits) <= 15
                    or kind == 2 and 14 <= len(digits) <= 19 and passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_rules_equal_plain_patterns():
    random.seed(1)
    for _ in range(20000):
        text = "".join(random.choices("a.@b-_1 2+()9:0x", k=random.randint(1, 40)))
        assert rule_spans(text) == plain_search(text)


def test_long_runs_take_linear_time():
    assert rule_spans("a" * 10 ** 6 + "999." * 10 ** 5 + "1" * 10 ** 6 + "@" * 10 ** 5) == []


def test_keys_are_added_and_wrong_cards_are_not(spark, odd_docs, no_docs):
    texts = ['mail bob@example.com now', f'token = "{KEY}" and é +1 (017) 555-7713', "card 4111 1111 1111 1111 or 4111111111111112", None, ""] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [spans[i] for i in range(5)] == [[("email", 5, 20)], [("secret", 9, 49), ("phone", 57, 74)], [("card", 5, 24)], [], []]
    hidden = {r.doc_id: r.t for r in docs.select("doc_id", masked(F.col("text"), learn_classifier(docs)).alias("t")).collect()}
    assert [hidden[i] for i in range(5)] == ["mail [email] now", 'token = "[secret]" and é [phone]', "card [card] or 4111111111111112", None, ""]
    assert find_personal_data(odd_docs).count() == odd_docs.count() and find_personal_data(no_docs).count() == 0


def test_keys_of_any_length_are_found(spark):
    docs = spark.createDataFrame([(i, f'token = "{KEY * (1 + 39 * (i % 2))}"') for i in range(10)], "doc_id bigint, text string")
    assert {r.t for r in docs.select(masked(F.col("text"), learn_classifier(docs)).alias("t")).collect()} == {'token = "[secret]"'}
    assert further_spans("a1" * 10 ** 6, []) == [(0, 4, 2 * 10 ** 6)]


def drawn(rng: random.Random, letters: str, n: int) -> str:
    return "".join(rng.choices(letters, k=n))


def ordinary(rng: random.Random) -> list[str]:
    """Made-up text with links, paths and ids that are no secrets."""
    ids = drawn(rng, string.hexdigits.lower(), 40)
    return [f"see https://example.com/a/b{rng.randint(1, 99)}/c2d3/page4 there", f"commit {ids} fixed it",
            f"in /usr/lib/python3/site-packages/lib{rng.randint(1, 99)}x2y3/file", f"id {ids[:8]}-2fa1-11d2-883f-{ids[:12]} here",
            f"the step-{rng.randint(1, 99)}-of-the-4-part-plan-b2"]


def secrets(rng: random.Random) -> list[str]:
    """Made-up keys of several kinds and lengths."""
    letters = string.ascii_letters + 3 * string.digits
    return [f'token = "{drawn(rng, string.hexdigits.lower(), 40)}"', f"key: {drawn(rng, letters, 32)}", f"use ghp_{drawn(rng, letters, 36)} now",
            f"password={drawn(rng, letters, 900)}", f"https://example.com/?token={drawn(rng, letters, 30)}"]


@pytest.mark.parametrize("n_ordinary, n_secret", [(160, 8), (8, 8), (0, 2), (4, 0), (1, 100)])
def test_secrets_go_and_links_paths_and_commits_stay(n_ordinary, n_secret):
    rng = random.Random(4)
    stay, go = (sum((make(rng) for _ in range(n)), []) for make, n in ((ordinary, n_ordinary), (secrets, n_secret)))
    counts = Counter(describe(t, s, False) for t in stay + go for s in further_spans(t, []))
    model = fit_classifier(sorted(counts.items()))
    assert [t for t in stay if all_spans(t, model)[1]] == []
    assert [t for t in go if not all_spans(t, model)[1]] == []
