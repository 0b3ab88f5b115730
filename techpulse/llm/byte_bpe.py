"""Token ids of texts under a byte-level BPE vocabulary file.

The ids are those of the ``tokenizers`` library with ``add_special_tokens=False``.
The same vocabulary is merged by ``tiktoken``, several times faster; only texts
that spell out a special token, or hold a run too long for it, go to the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this kind of vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in such files: visible Latin-1
    characters stand for themselves, the others follow from code point 256."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes texts to arrays of little-endian ids, two bytes each where the vocabulary allows."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.size = 1 + max(*vocabulary.values(), *(t["id"] for t in spec["added_tokens"]))
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.coder = tiktoken.Encoding("file", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            bytes(letters[c] for c in token): i for token, i in vocabulary.items()})
        self.path, self.library = path, None

    def encode(self, text: str) -> np.ndarray:
        if not any(s in text for s in self.special):
            try:
                return self.coder.encode_to_numpy(text).astype(self.dtype)
            except ValueError:  # a run of a million or more white-space characters
                pass
        self.library = self.library or Tokenizer.from_file(self.path)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype)
