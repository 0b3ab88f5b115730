"""The corpus jobs over a small folder of tables, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from techpulse.llm import jobs
from techpulse.session import new_run_folder


@pytest.fixture(scope="module")
def corpus(spark, documents):
    """A folder with 150 documents, of which some are null, empty or equal, and their labels."""
    text = "CASE WHEN doc_id % 40 = 3 THEN NULL WHEN doc_id % 40 = 5 THEN '' WHEN doc_id % 40 = 7 THEN 'Same text A1' ELSE text END AS text"
    folder = new_run_folder(spark, "test_corpus")
    docs = documents.where("doc_id < 150").selectExpr("doc_id", text, "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality", "int(doc_id % 9 = 0) AS toxic").write.parquet(f"{folder}/labels.parquet")
    return folder, sorted((r.doc_id, r.text or "") for r in docs.collect())


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_tokens_in_sequences_and_files(spark, corpus, tokenizers_dir):
    folder, docs = corpus
    library, pieces, at = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json"), defaultdict(list), 0
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in docs}
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r.length)
        assert r.ids_crc32 == crc((ids[r.doc_id] + [0])[r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id]) + 1
    assert {i: sum(n) for i, n in pieces.items()} == {i: len(x) + 1 for i, x in ids.items()}
    found = {r.doc_id: tuple(r)[1:] for r in jobs.token_files(spark, folder).collect()}
    for i, x in ids.items():
        assert found.pop(i) == (at, len(x) + 1, crc(x + [2]))
        at += len(x) + 1
    assert not found


def test_round_trip_digests(spark, corpus, tokenizers_dir):
    folder, docs = corpus
    library = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json")
    library.no_truncation()
    library.no_padding()
    found = {r.doc_id: tuple(r)[1:] for r in jobs.token_round_trip(spark, folder).collect()}
    for i, text in docs:
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_altered_documents_fail_their_proof(spark, corpus):
    folder, docs = corpus
    altered = {i for i, t in docs if zlib.crc32(str(i).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in t)}
    rows = jobs.dataset_manifest(spark, folder).collect()
    assert len(rows) == len(docs) and {r.doc_id for r in rows if not r.verified} == altered
    assert all((r.folded_root == r.root) == r.verified for r in rows) and len({r.root for r in rows}) == 1


def test_models_hold_documents_out(spark, corpus):
    folder, docs = corpus
    out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _ in docs}
    quality = jobs.document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in quality} == out and all(r.predicted == (r.score >= 0.7) for r in quality)
