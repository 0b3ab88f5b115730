from __future__ import annotations

import random
import re

from techpulse.llm import near_duplicates
from techpulse.llm.near_duplicates import NearDuplicateSettings, keep_one_of_each_group, near_duplicate_groups


def brute_force(texts: dict[int, str], k: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def edited_copies() -> dict[int, str]:
    """Chains of copies, each with a few more words changed than the last, so that ends are not alike."""
    random.seed(5)
    texts = {}
    for _ in range(12):
        words = [f"w{random.randrange(500)}" for _ in range(random.choice([4, 30, 80]))]
        for _ in range(10):
            texts[len(texts)] = " ".join(words)
            words = list(words)
            words[random.randrange(len(words))] = f"new{random.randrange(10 ** 6)}"
    return texts


def test_groups_equal_brute_force_with_split_stars(spark, monkeypatch):
    texts = edited_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for block in (near_duplicates.BLOCK_SHINGLES, 150):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        for k, percent in ((3, 85), (5, 80)):
            found = near_duplicate_groups(docs, NearDuplicateSettings(k, percent)).collect()
            assert {r.doc_id: r.component_id for r in found} == brute_force(texts, k, percent)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id in (1, 2, 3, 8)} == {1: 0, 2: 0, 3: 0, 8: 1}
    assert all(r.kept == (r.doc_id is not None) for r in rows)
    assert near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays(odd_docs):
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 5, 6, 7, 8]
