from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from techpulse.llm.token_files import IndexPart, PerfectHash, TokenFileSettings, index_part, read_documents, write_token_files
from techpulse.session import shared_file


def test_keys_are_numbered_without_gaps():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 63, 1000, 50_000):
        keys = np.unique(np.concatenate([rng.integers(0, 1 << 64, n // 2, np.uint64), np.arange(n - n // 2, dtype=np.uint64)]))
        assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))


def test_an_index_tells_strangers_from_its_keys():
    keys = np.arange(0, 20_000, 2, dtype=np.uint64)
    places = np.stack([keys.astype(np.int64) * i for i in (1, 2, 3)])
    part = IndexPart(index_part(keys, np.ones(len(keys), bool), places))
    asked = np.arange(20_000, dtype=np.uint64)
    of, found = part.find(asked, np.ones(len(asked), bool))
    assert asked[of].tolist() == keys.tolist() and (found == places).all()


def written(docs, tokenizers_dir, **sizes):
    return write_token_files(docs, TokenFileSettings(f"{tokenizers_dir}/byte_bpe_50k.json"), **sizes)


def test_every_document_is_found(documents, no_docs, tokenizers_dir):
    docs = documents.where("doc_id < 200")
    files = written(docs, tokenizers_dir, shard_bytes=20_000, part_keys=30)
    library, start, payload = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json"), 0, b""
    found = {r.doc_id: r for r in read_documents(files, docs).collect()}
    for d in docs.orderBy("doc_id").collect():
        ids = library.encode(d.text or "", add_special_tokens=False).ids + [2]
        r = found.pop(d.doc_id)
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start, payload = start + len(ids), payload + np.array(ids, "<u2").tobytes()
    assert not found and files.shards.count() > 4 and files.index.count() > 4
    # The shards, one after another, are the ids and nothing else.
    stored = [open(shared_file(s.path)[1], "rb").read() for s in files.shards.orderBy("shard").collect()]
    assert b"".join(stored) == payload
    assert read_documents(files, docs.selectExpr("doc_id + 1000000 AS doc_id")).count() == 0
    assert read_documents(written(no_docs, tokenizers_dir), no_docs).count() == 0


def test_odd_rows(odd_docs, tokenizers_dir):
    library = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    want = sorted((d.doc_id or -1, library.encode(d.text or "", add_special_tokens=False).ids + [2]) for d in odd_docs.collect())
    rows = read_documents(written(odd_docs, tokenizers_dir), odd_docs).collect()
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    ends = sorted((r.start, r.start + r.n_tokens) for r in rows)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
