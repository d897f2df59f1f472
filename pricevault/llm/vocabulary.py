"""Merge tables of byte-level BPE tokenizers, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np

NEVER = 2**62
CACHED_PIECES = 400_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter by which the files write each byte: itself where printable, else from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens numbered by age: bytes are 0 to 255, the result of merge ``r`` is ``256 + r``.

    ``ids`` turns these numbers into the file's token ids. ``left`` and ``right`` give the two tokens that a
    merged token was made of. Special tokens follow after the last merge.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        name_of_byte = {b: c for c, b in letters.items()}
        names = [name_of_byte[b] for b in range(256)] + [a + b for a, b in merges]
        number = {name: i for i, name in reversed(list(enumerate(names)))}
        self.specials = {t["content"]: len(names) + i for i, t in enumerate(spec.get("added_tokens", []))}
        self.token_bytes = [as_bytes(n) for n in names] + [s.encode() for s in self.specials]
        self.number = {t: i for i, t in reversed(list(enumerate(self.token_bytes[: len(names)])))}
        self.left = [*range(256), *(number[a] for a, _ in merges)]
        self.right = [*range(256), *(number[b] for _, b in merges)]
        self.pairs = {(a, b): i for i, (a, b) in reversed(list(enumerate(zip(self.left, self.right)))) if i >= 256}
        self.ids = np.array([model["vocab"][n] for n in names] + [t["id"] for t in spec.get("added_tokens", [])], np.uint32)
        self._compatible: dict[tuple[int, int], bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` followed by those of ``b`` gives exactly these two tokens."""
        known = self._compatible.get((a, b))
        if known is None:
            if len(self._compatible) > 2_000_000:
                self._compatible.clear()
            known = self._compatible[a, b] = self._check(a, b)
        return known

    def _check(self, a: int, b: int) -> bool:
        # Take back the younger of the two tokens at the seam, again and again. If at any time the tokens
        # there would have merged with each other before the next merge was due, the seam cannot last.
        due = NEVER
        while self.pairs.get((a, b), NEVER) >= due or (a, b) not in self.pairs:
            if max(a, b) < 256:
                return True
            if a > b:
                due, a = a, self.right[a]
            else:  # of equal merges the left one comes first
                due, b = b + 1, self.left[b]
        return False


@cache
def load_vocabulary(definition: str) -> Vocabulary:
    """One vocabulary for each definition and process."""
    return Vocabulary(definition)


class PieceCache(dict):
    """Results by piece of text, made on first sight; emptied when full, so that memory stays bounded."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, piece: str):
        if len(self) >= CACHED_PIECES:
            self.clear()
        value = self[piece] = self.make(piece)
        return value
