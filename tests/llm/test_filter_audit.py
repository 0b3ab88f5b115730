from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from techpulse.llm.filter_audit import audit, difference, document_posting_lists, posting_lists, union


def test_merges_equal_set_operations():
    rng = random.Random(3)
    for _ in range(2000):
        lists = [sorted(rng.sample(range(50), rng.randint(0, 30))) for _ in range(rng.randint(0, 6))]
        assert union(lists) == sorted(set().union(*lists))
        a, b = (sorted(rng.sample(range(50), rng.randint(0, 30))) for _ in range(2))
        assert difference(a, b) == sorted(set(a) - set(b))


def failures(text: str, seen: set[str]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             bool(re.search(r"[#$%&*|]", text)), text in seen]
    return "".join(f for f, failed in zip("ABCDE", found) if failed)


def applied_in_every_order(docs: list, labels: dict) -> dict:
    """The filters applied one after another to lists of documents."""
    parts, first = defaultdict(list), {}
    for d in docs:
        if d.doc_id is not None:
            first[d.text or ""] = min(first.get(d.text or "", d.doc_id), d.doc_id)
    for d in docs:
        earlier = {d.text or ""} if d.doc_id is not None and first[d.text or ""] < d.doc_id else set()
        parts[d.source or ""].append((failures(d.text or "", earlier), *labels.get(d.doc_id, (0, 0))))
    want = {}
    for part, rows in parts.items():
        removed_in_all = defaultdict(int)
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                removed, redundant = [r for r in left if f in r[0]], sum(f in r[0] for r in gone)
                left, gone = [r for r in left if f not in r[0]], gone + removed
                removed_in_all[f] += len(removed)
                want[part, "".join(order), step] = [len(left), len(removed), redundant, sum(r[0] == f for r in rows),
                                                    sum(r[1] for r in removed), sum(r[2] for r in removed)]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                want[part, "".join(order), step].append(removed_in_all[f])
    return want


def check(spark, docs, label_rows: list[tuple]):
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in audit(document_posting_lists(docs, labels), "ABCDE", ["good", "toxic"]).collect()}
    assert got == applied_in_every_order(docs.collect(), {i: (int(q == 1), int(t == 1)) for i, q, t in label_rows})
    return got


def test_counts_equal_applying_the_filters(spark, documents):
    docs = documents.where("doc_id < 300").selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, source) AS source")
    assert len(check(spark, docs, [(i, i % 2, int(i % 7 == 0)) for i in range(0, 300, 2)])) == 120 * 5 * 21


def test_odd_rows(spark, odd_docs, no_docs):
    check(spark, odd_docs, [(4, 1, 0), (6, None, 1), (99, 1, 1)])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit(document_posting_lists(no_docs, labels), "ABCDE", ["good", "toxic"]).count() == 0


def test_ranges_of_a_part_add_up(spark):
    rows = spark.createDataFrame([("p", i, i % 2 == 0, i % 3 == 0, i % 5 == 0) for i in range(100)], "part string, doc_id bigint, x boolean, y boolean, m boolean")
    lists = posting_lists(rows, ["x", "y", "m"], range_rows=7)
    assert lists.count() >= 15 and max(r.documents for r in lists.collect()) == 7
    first = {r.filter_order: r for r in audit(lists, "xy", ["m"]).where("step = 2").collect()}
    assert (first["xy"].kept, first["xy"].removed, first["xy"].redundant, first["xy"].m_lost) == (33, 17, 17, 3)
