"""A minimal acyclic automaton that maps words to token ids, in one flat array.

Words share prefixes and suffixes. Every edge carries the number of words that
sort before those it leads to, so the edges of a word add up to its rank, which
selects its ids. The flat form is written as a file and memory-mapped by every
worker; many words are looked up together, one byte position at a time.
"""

from __future__ import annotations

import numpy as np


def build(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Compile words and their ids to the flat form. Empty words are left out.

    States are numbered as they become final: when the next word (in byte order)
    leaves a branch, each state on it is replaced by an equal one if there is any.
    """
    register: dict[tuple, int] = {}
    edges: list[tuple] = []  # of each numbered state: (byte, target, skipped words)
    sizes: list[int] = []  # words that can be completed from a state
    path: list[tuple[bool, list]] = [(False, [])]  # open states of the current word

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            final, out = path.pop()
            key = (final, tuple(out))
            if key not in register:
                register[key], total, numbered = len(edges), int(final), []
                for byte, target in out:
                    numbered.append((byte, target, total))
                    total += sizes[target]
                edges.append((final, numbered))
                sizes.append(total)
            path[-1][1].append((word[len(path) - 1], register[key]))

    last, words = b"", sorted(w for w in entries if w)
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared, last)
        path += [(False, []) for _ in word[shared:]]
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    total, root = 0, []
    for byte, target in path[0][1]:
        root.append((byte, target, total))
        total += sizes[target]
    edges.append((False, root))

    flat = sorted((state * 256 + byte, target, skip) for state, (_, out) in enumerate(edges) for byte, target, skip in out)
    ids = [entries[w] for w in words]
    bounds = np.cumsum([0, *map(len, ids)])
    parts = [np.array(flat, np.int64).reshape(-1, 3).T.ravel(), np.array([final for final, _ in edges]), bounds,
             np.array([i for word in ids for i in word])]
    sizes_of = [len(flat), len(edges), len(words), max(map(len, words), default=0)]
    return np.concatenate([np.array(sizes_of), *parts]).astype(np.int32 if len(edges) < 1 << 22 else np.int64)


class Automaton:
    """Looks words up in the flat form."""

    def __init__(self, flat: np.ndarray) -> None:
        n_edges, n_states, n_words, self.longest = (int(x) for x in flat[:4])
        cuts = np.cumsum([4, n_edges, n_edges, n_edges, n_states, n_words + 1])
        self.keys, self.target, self.skip, self.final, self.bounds = (flat[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        self.ids, self.root = flat[cuts[-1]:], n_states - 1

    def ids_of(self, rank: int) -> np.ndarray:
        """The ids of the word of that rank."""
        return self.ids[self.bounds[rank]:self.bounds[rank + 1]]

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The rank of each word in byte order, -1 for words that are not in it."""
        length = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(length) - length
        data = np.frombuffer(b"".join(words), np.uint8)
        state, rank = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        live = np.flatnonzero((length > 0) & (length <= self.longest))
        found = np.zeros(len(words), bool)
        for position in range(self.longest if len(self.keys) else 0):
            key = state[live] * 256 + data[start[live] + position]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            match = self.keys[at] == key
            live, at = live[match], at[match]
            state[live] = self.target[at]
            rank[live] += self.skip[at]
            ended = length[live] == position + 1
            found[live[ended]] = self.final[state[live[ended]]] == 1
            live = live[~ended]
        return np.where(found, rank, -1)
