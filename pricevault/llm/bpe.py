"""Exact BPE encoding in linear time, and decoding through an offset table.

The encoder never runs merges. An Aho-Corasick automaton gives the longest token at every position of a
piece. Tokens are laid from left to right, each only if it is compatible with the one before it; if none
fits, the last token is taken back and a shorter one tried. A position from which no token fits is never
tried twice, which keeps the work linear. The result equals that of running all merges in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays, pretokens
from pricevault.llm.vocabulary import PieceCache, Vocabulary, load_vocabulary, tokenizer_path
from pricevault.sources.tables import read_table


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = vocabulary
        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.number.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), number))
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.pieces = PieceCache(self._piece_bytes)
        order = np.argsort(vocabulary.ids)
        if not np.array_equal(vocabulary.ids[order], np.arange(len(order))):
            raise ValueError("token ids must be 0, 1, 2, ...")
        parts = [vocabulary.token_bytes[i] for i in order]
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            whole = self.words.token_bytes[token]
            self.shorter[token] = next((t for k in range(len(whole) - 1, 0, -1) if (t := self.words.number.get(whole[:k])) is not None), None)
        return self.shorter[token]

    def tokens(self, piece: bytes) -> list[int]:
        """Token numbers of one piece."""
        whole = self.words.number.get(piece)
        if whole is not None:
            return [whole]
        longest = [(0, 0)] * len(piece)
        for end, found in self.automaton.iter(piece.decode("latin-1")):
            start = end + 1 - found[0]
            longest[start] = max(longest[start], found)
        laid: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0][1]
        while at < len(piece):
            while token is not None:
                end = at + len(self.words.token_bytes[token])
                if end not in dead and (not laid or self.words.compatible(laid[-1], token)):
                    break
                token = self._next_shorter(token)
            if token is None:
                dead.add(at)
                token = laid.pop()
                at -= len(self.words.token_bytes[token])
                token = self._next_shorter(token)
            else:
                laid.append(token)
                at = end
                token = longest[at][1] if at < len(piece) else None
        return laid

    def _piece_bytes(self, piece: str) -> bytes:
        special = self.words.specials.get(piece)
        numbers = self.tokens(piece.encode()) if special is None else [special]
        return self.words.ids[numbers].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit numbers."""
        return [b"".join(map(self.pieces.__getitem__, p)) for p in pretokens.split_each(texts, tuple(self.words.specials))]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, gathered from one table of all tokens' bytes."""
        begin, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = begin - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


@cache
def load_encoder(definition: str) -> Encoder:
    """One encoder for each definition and process."""
    return Encoder(load_vocabulary(definition))


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, read by the caller so that tasks need no access to it."""
    with open(path or tokenizer_path(), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every text and decode the ids again: ``doc_id``, ``token_ids`` (array) and ``decoded``.

    Null texts count as empty and give no tokens. Special strings inside a text become their special token.
    Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(shared.value)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                encoded = encoder.encode([t or "" for t in part["text"].to_pylist()])
                ids = np.frombuffer(b"".join(encoded), np.uint32)
                ends = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
                texts = [encoder.decode(ids[a:b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and SHA-256 digests of its token ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), read_definition())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
