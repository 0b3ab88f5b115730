from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from techpulse.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def whole_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree built in memory, and every leaf's siblings."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i in range(len(nodes)):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            for leaf in below[i]:
                proofs[leaf] += run[:i % 16] + run[i % 16 + 1:]
        nodes, below = [sha("".join(nodes[i:i + 16])) for i in runs], [sum(below[i:i + 16], []) for i in runs]
    return nodes[0], proofs


def check(docs) -> None:
    found = merkle.manifest(docs, "source", "doc_id", merkle.record_digest(*map(F.col, FIELDS)), F.col("doc_id"))
    got = sorted(found.select(F.coalesce("record.doc_id", F.lit(-1)), "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")),
                              merkle.folded(F.col("leaf"), F.col("proof"))).collect())
    sources = defaultdict(list)
    for d in docs.select(*FIELDS).collect():
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in d))
        sources[b"" if d.source is None else b"=" + d.source.encode()].append((-1 if d.doc_id is None else d.doc_id, leaf))
    trees = [(sorted(sources[s]), *whole_tree([leaf for _, leaf in sorted(sources[s])])) for s in sorted(sources)]
    root, above = whole_tree([subroot for _, subroot, _ in trees])
    assert got == sorted((doc, leaf, subroot, root, sha("".join(own + top)), root)
                         for (leaves, subroot, proofs), top in zip(trees, above) for (doc, leaf), own in zip(leaves, proofs))


def test_proofs_equal_a_tree_built_in_memory(documents):
    # One source with over 256 documents, many with one, one without a name.
    source = F.expr("CASE WHEN doc_id % 7 = 0 THEN NULL WHEN doc_id % 3 = 0 THEN 'a' WHEN doc_id % 20 = 1 THEN concat('é', doc_id) ELSE source END")
    check(documents.withColumn("source", source))


def test_sizes_at_which_levels_are_added(spark):
    sizes = {"one": 1, "run": 16, "more": 17, "subtree": 256, "over": 257, "long": 4097}
    rows = [(1000 * k + i, name, None, i, f"text {i}") for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    check(spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string"))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert merkle.manifest(no_docs, "source", "doc_id", merkle.record_digest(F.col("text")), F.col("doc_id")).count() == 0


def test_an_altered_record_fails(spark):
    docs = spark.createDataFrame([(i, "s", f"t{i}") for i in range(40)], "doc_id bigint, source string, text string")
    found = merkle.manifest(docs, "source", "doc_id", merkle.record_digest(F.col("text")), F.col("doc_id"))
    altered = merkle.folded(merkle.record_digest(F.lit("other")), F.col("proof"))
    assert found.where(altered == F.col("root")).count() == 0 and found.count() == 40
