"""Exact token counts by finite-state transducers, without producing the tokens.

The split machine of :mod:`pricevault.llm.pretokens` cuts texts into pieces. A second deterministic
transducer reads a piece byte by byte; every transition carries the number of tokens it adds. Its state is
the longest end of what was read that may still grow into a token, with the last token and the token count
at each position of that end. This is all that later bytes can depend on, so the states are finite in
number. They are compiled when first reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays, pretokens
from pricevault.llm.bpe import read_definition
from pricevault.llm.vocabulary import PieceCache, Vocabulary, load_vocabulary
from pricevault.sources.tables import read_table

MOST_STATES = 200_000


class State(dict):
    """Transitions by byte: (next state, tokens added)."""

    def __init__(self, owner: TokenCounter, tail: bytes, marks: tuple[tuple[int, int], ...]):
        super().__init__()
        self.owner, self.tail, self.marks = owner, tail, marks

    def __missing__(self, byte: int) -> tuple[State, int]:
        step = self[byte] = self.owner.compile(self, byte)
        return step


class TokenCounter:
    """Counts the tokens of pieces; ``marks`` hold (last token, tokens so far, relative) by position."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = vocabulary
        self.open = {t[:k] for t in vocabulary.number for k in range(1, len(t))}
        self.pieces = PieceCache(self._count)
        self.states: dict[tuple, State] = {}
        self.start = State(self, b"", ((-1, 0),))

    def compile(self, state: State, byte: int) -> tuple[State, int]:
        """The transition for one more byte: the token that then ends the text, and the state left by it."""
        tail, marks = state.tail + bytes([byte]), state.marks
        for at in range(len(tail)):
            token = self.words.number.get(tail[at:])
            if token is not None and (marks[at][0] < 0 or self.words.compatible(marks[at][0], token)):
                break
        count = marks[at][1] + 1
        keep = next((k for k in range(len(tail)) if tail[k:] in self.open), len(tail))
        left = tuple((t, n - count) for t, n in (*marks, (token, count))[keep:])
        key = (tail[keep:], left)
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key], count

    def _count(self, piece: str) -> int:
        if piece in self.words.specials:
            return 1
        if len(self.states) > MOST_STATES:
            self.states.clear()
            self.start = State(self, b"", ((-1, 0),))
        state, total = self.start, 0
        for byte in piece.encode():
            state, emitted = state[byte]
            total += emitted
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        pieces, firsts = pretokens.split(texts, tuple(self.words.specials))
        sums = np.concatenate([[0], np.cumsum(np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces)))])
        return sums[firsts[1:] - 1] - sums[firsts[:-1]]  # the mark between two texts is a piece, too


@cache
def load_counter(definition: str) -> TokenCounter:
    """One counter for each definition and process."""
    return TokenCounter(load_vocabulary(definition))


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Add up the tokens of every text: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null texts count as empty: no bytes, no tokens. Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(shared.value)
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                counts = counter.count([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], n_bytes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with those over a context of 1024 tokens marked."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), read_definition())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
