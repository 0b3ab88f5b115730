"""Encoding and decoding texts under a BPE vocabulary with word ends.

Such a vocabulary drops white space, so each space-delimited word has ids of its
own. The corpus's most frequent words are encoded once and compiled into a
minimal automaton, which workers memory-map; all other words are merged exactly,
by the vocabulary's rules. The ids are those of the ``tokenizers`` library with
``add_special_tokens=False``, the text that of its ``decode``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from techpulse.llm.automaton import Automaton, build
from techpulse.llm.tables import Scratch, write_shared_file
from techpulse.llm.words import slices

#: White space that parts words for sure, whatever surrounds it.
_GAP = r"[\x09-\x0D\x20]+"


class WordBpe:
    """The vocabulary's own rules, for words between white space."""

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words one after another, and where each word's begin and end.

        All are merged in one call, a space apart; where its tokens begin in the
        text tells them from the next word's."""
        texts = [w.decode() for w in words]
        coded = self.library.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        begins = np.array([begin for begin, _ in coded.offsets], np.int64)
        return np.array(coded.ids, np.int32), np.searchsorted(begins, starts).tolist()

    def entries(self, ids: np.ndarray, bounds: list[int]) -> Iterator[tuple[bytes, str]]:
        """Of each word, its ids as bytes and the text they decode to."""
        raw, tokens = ids.astype(np.int32, copy=False).tobytes(), [self.tokens[i] for i in ids.tolist()]
        return ((raw[4 * a:4 * b], " ".join(tokens[a:b])) for a, b in zip(bounds, bounds[1:]))


class WordCache:
    """The lexicon and the words met so far. A worker keeps it from task to task."""

    latest: tuple[str, WordCache] | None = None

    def __init__(self, tokenizer: str, lexicon: np.ndarray, room: int) -> None:
        self.rules, self.automaton, self.room = WordBpe(tokenizer), Automaton(lexicon), room
        self.frequent = list(self.rules.entries(self.automaton.ids, self.automaton.bounds.tolist()))
        self.known: dict[bytes, tuple[bytes, str]] = {}

    @classmethod
    def of(cls, name: str, tokenizer: str, kind: str, room: int) -> WordCache:
        if cls.latest is None or cls.latest[0] != name:
            cls.latest = name, cls(tokenizer, np.memmap(SparkFiles.get(name), kind, "r"), room)
        return cls.latest[1]

    def look_up(self, words: set[bytes]) -> dict[bytes, tuple[bytes, str]]:
        """A table that has an entry for each of ``words``, and maybe others."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.room:
            self.known.clear()
            new = words
        new = list(new)
        ranks = self.automaton.ranks(new).tolist()
        unseen = [w for w, rank in zip(new, ranks) if rank < 0]
        merged = self.rules.entries(*self.rules.encode(unseen))
        self.known.update((w, self.frequent[rank] if rank >= 0 else next(merged)) for w, rank in zip(new, ranks))
        return self.known


def frequent_words(docs: DataFrame, least_share: float) -> list[str]:
    """Space-delimited words of at most 64 characters that make up at least
    ``least_share`` of all such words: never more than its inverse."""
    word = docs.select(F.explode(F.split("text", _GAP)).alias("word")).where("length(word) BETWEEN 1 AND 64")
    counted = Scratch(docs.sparkSession, "word_counts").save(word.groupBy("word").count())
    total = counted.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    return [r.word for r in counted.where(F.col("count") >= least_share * total).select("word").collect()]


def encode_and_decode(docs: DataFrame, tokenizer: str, least_share: float = 5e-6, cached: int = 400_000) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded``. Null and empty
    texts have no ids and decode to an empty text. Rows do not affect each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    frequent = [w.encode() for w in frequent_words(texts, least_share)]
    ids, bounds = WordBpe(tokenizer).encode(frequent)
    lexicon = build({w: ids[a:b].tolist() for w, a, b in zip(frequent, bounds, bounds[1:])})
    file = write_shared_file(spark, "lexicon", lexicon.tobytes())
    spark.sparkContext.addFile(file)
    name, kind = file.rsplit("/", 1)[1], lexicon.dtype.str

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCache.of(name, tokenizer, kind, cached)
        for batch in batches:
            for part in slices(batch.column(1)):
                raw, bounds = part.data.tobytes(), part.offsets.tolist()
                split = [raw[a:b].split() for a, b in zip(bounds, bounds[1:])]
                known = words.look_up(set().union(*split))
                found = [[known[w] for w in doc] for doc in split]
                ids = [b"".join([f[0] for f in doc]) for doc in found]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.first:part.last], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                     pa.array([" ".join([f[1] for f in doc if f[1]]) for doc in found], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return texts.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
