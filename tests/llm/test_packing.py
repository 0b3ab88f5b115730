from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from techpulse.llm.byte_bpe import ByteBpe
from techpulse.llm.packing import PackingSettings, hilbert_keys, pack_sequences


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_ids_equal_the_library(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    ours, library = ByteBpe(path), Tokenizer.from_file(path)
    for text in ("", "  a  b\n\n c ", "it's DON'T 'twas", "x <|endoftext|> y", "日本 ١٢ ½ é à", "\x1c a\x85b"):
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def check_pieces(pieces: list, texts: list[str], library: Tokenizer, length: int) -> None:
    """Every id of every text lies in one piece, and sequences have no gaps."""
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at and n > 0
            at += n
        assert at <= length
    got = sorted(sum((ids for _, ids in sorted(parts)), []) for parts in found.values())
    assert got == sorted(library.encode(t, add_special_tokens=False).ids + [0] for t in texts)


def test_pieces_hold_every_token_once(documents, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    docs = documents.where("doc_id < 150")
    pieces = pack_sequences(docs, PackingSettings(path, length=256)).collect()
    check_pieces(pieces, [r.text or "" for r in docs.collect()], Tokenizer.from_file(path), 256)
    assert sum(p.length for p in pieces) > 0.97 * 256 * len({p.sequence_id for p in pieces})
    assert pack_sequences(no_docs, PackingSettings(path)).count() == 0


def test_odd_rows(odd_docs, tokenizers_dir):
    pieces = pack_sequences(odd_docs, PackingSettings(f"{tokenizers_dir}/byte_bpe_50k.json")).collect()
    assert {p.doc_tokens for p in pieces if p.doc_id in (1, 2)} == {1}
    assert sum(p.start == 0 for p in pieces) == odd_docs.count()


def test_long_white_space_is_encoded(tokenizers_dir):
    path, text = f"{tokenizers_dir}/byte_bpe_50k.json", "a" + " " * 1_100_000 + "b"
    assert ByteBpe(path).encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
