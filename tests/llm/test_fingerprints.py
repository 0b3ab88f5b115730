from __future__ import annotations

import numpy as np

from techpulse.llm.fingerprints import compare_with_next, fingerprints, likeness


def check(docs) -> list:
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.select("doc_id", "text").collect()))
    found = compare_with_next(docs).collect()
    edited = [(i, len(t), t[:len(t) - len(t) // 2] + after[:len(t) // 2]) for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1])]
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_chars, r.edited) for r in found) == sorted(edited)
    return found


def test_edited_texts_and_likeness(documents):
    found = check(documents)
    prints = {}
    for r in documents.collect():
        prints.setdefault(r.text or "", []).append(r.doc_id)
    of = {r.doc_id: r.fingerprint for r in found}
    assert all(len({of[i] for i in ids}) == 1 for ids in prints.values())
    assert np.mean([r.near_edited > r.near_next for r in found]) > 0.9
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    check(odd_docs.where("doc_id = 8"))
    assert compare_with_next(no_docs).count() == 0


def test_likeness_follows_the_shared_terms():
    """Texts of 300 words each, of which both have a known part."""
    every = np.empty(0, np.uint64)
    for shared, least, most in ((300, 1, 1), (299, 0.95, 0.999), (200, 0.35, 0.65), (0, 0, 0.1)):
        texts = [" ".join(f"w{run}x{i}" for i in range(shared)) + " " + " ".join(f"{side}{run}x{i}" for i in range(300 - shared))
                 for run in range(20) for side in "ab"]
        prints = fingerprints(texts, every)
        assert least <= np.mean([likeness(a, b) for a, b in zip(prints[::2], prints[1::2])]) <= most
