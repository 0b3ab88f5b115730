from __future__ import annotations

import random

from tokenizers import Tokenizer

from techpulse.llm.automaton import Automaton, build
from techpulse.llm.word_bpe import encode_and_decode


def test_automaton_finds_its_words_only():
    random.seed(2)
    words = {bytes(random.choices(b"ab\xff\x00", k=random.randint(1, 7))): [random.randint(0, 99)] * random.randint(0, 3) for _ in range(800)}
    others = [bytes(random.choices(b"abc", k=random.randint(0, 9))) for _ in range(800)]
    automaton = Automaton(build(words))
    ranks = automaton.ranks([*words, *others]).tolist()
    assert ranks[:len(words)] == [sorted(words).index(w) for w in words]
    assert [automaton.ids_of(r).tolist() if r >= 0 else None for r in ranks] == [*words.values(), *(words.get(w) for w in others)]
    assert Automaton(build({})).ranks([b"a", b""]).tolist() == [-1, -1]


def test_equal_suffixes_share_states():
    assert build({s.encode(): [1] for s in ("walking", "talking")})[1] == build({b"walking": [1]})[1]


def test_ids_and_text_equal_the_library(spark, documents, odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    odd = ["İstanbul ΑΣ. Σ it's DON'T", "a<|startoftext|>b <|endoftext|>", "é ́x", "١٢3 日本語、x a b \x1c c"]
    texts = spark.createDataFrame(list(enumerate(odd)), "doc_id bigint, text string").union(
        odd_docs.where("doc_id < 9").select("doc_id", "text")).union(documents.where("doc_id < 200").select("doc_id", "text"))
    expected = []
    for r in texts.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    found = encode_and_decode(texts, path, least_share=1e-3, cached=2000).collect()
    assert sorted((r.doc_id, r.ids, r.decoded) for r in found) == sorted(expected)
    assert encode_and_decode(no_docs, path).count() == 0
