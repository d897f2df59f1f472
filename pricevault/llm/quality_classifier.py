"""Judge the quality of texts with a small convolutional network over their bytes.

A text is read in chunks of 16 bytes, each overlapping the next by half. Every byte is looked up as a short
vector; learned filters respond to the vectors of a chunk. Of each filter only the strongest response in the whole
text counts ("max pooling"), and one logistic unit combines these into a probability. The network is trained in
plain NumPy on a bounded sample of labelled documents, then sent to the tasks, which score every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays
from pricevault.sources.tables import read_table

HALF = 8
CHUNK = 2 * HALF
EMBEDDING = 8
FILTERS = 32
#: Stands for what lies behind the end of a text.
PAD = 256
#: Bytes scored at once. Longer texts are read piece by piece.
PIECE_BYTES = 1 << 18
#: Labelled documents of each class that the network is trained on, and the longest text among them, in bytes.
SAMPLE_PER_CLASS = 2000
LONGEST_SAMPLE = 1 << 14
EPOCHS = 12
BATCH = 32
RATE = 0.004


def _padded(raw: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of several texts with padding, so that each fills a chunk at least and a whole number of halves; and these numbers."""
    halves = np.maximum(2, -(-sizes // HALF))
    codes = np.full(halves.sum() * HALF, PAD, np.int16)
    shift = (np.cumsum(halves) - halves) * HALF - (np.cumsum(sizes) - sizes)
    codes[np.arange(len(raw)) + np.repeat(shift, sizes)] = raw
    return codes, halves


class ByteNetwork:
    """The network's weights, its forward pass and its training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.embedding = draw(0.5, PAD + 1, EMBEDDING)
        self.filters = draw((CHUNK * EMBEDDING) ** -0.5, FILTERS, CHUNK * EMBEDDING)
        self.floors = np.zeros(FILTERS, np.float32)
        self.weights = draw(FILTERS**-0.5, FILTERS)
        self.offset = np.zeros(1, np.float32)

    def _responses(self, codes: np.ndarray, halves: np.ndarray) -> np.ndarray:
        """Every filter's response to the chunk that begins with each half; the last half of a text begins none."""
        seen = self.embedding[codes].reshape(-1, HALF * EMBEDDING)
        cut = HALF * EMBEDDING
        out = seen @ self.filters[:, :cut].T
        out[:-1] += (seen @ self.filters[:, cut:].T)[1:]
        out[np.cumsum(halves) - 1] = -np.inf
        return out

    def strongest(self, raw: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text."""
        codes, halves = _padded(raw, sizes)
        return np.maximum.reduceat(self._responses(codes, halves), np.cumsum(halves) - halves, axis=0)

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        """The chance that texts are of good quality, from their strongest responses."""
        active = np.maximum(strongest + self.floors, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.weights + self.offset, -60, 60)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores of several texts; nulls count as empty."""
        raw, offsets = arrays.utf8(texts)
        sizes = np.diff(offsets)
        if len(raw) <= PIECE_BYTES:
            return self.probability(self.strongest(raw, sizes))
        best = np.full((len(sizes), FILTERS), -np.inf, np.float32)
        for k, (start, size) in enumerate(zip(offsets, sizes)):
            for at in range(0, max(1, size - HALF), PIECE_BYTES):  # a piece ends with the half that the next begins with
                piece = raw[start + at : start + min(size, at + PIECE_BYTES + HALF)]
                best[k] = np.maximum(best[k], self.strongest(piece, np.array([len(piece)]))[0])
        return self.probability(best)

    def _gradients(self, raw: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        codes, halves = _padded(raw, sizes)
        out, ends = self._responses(codes, halves), np.cumsum(halves)
        where = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(ends - halves, ends)])
        strongest = out[where, np.arange(FILTERS)]
        active = np.maximum(strongest + self.floors, 0)
        wrong = ((self.probability(strongest) - labels) / len(labels)).astype(np.float32)
        back = wrong[:, None] * self.weights * (active > 0)
        chunks = codes[where[:, :, None] * HALF + np.arange(CHUNK)]
        seen = self.embedding[chunks].reshape(len(labels), FILTERS, -1)
        to_bytes = (back[:, :, None] * self.filters).reshape(*chunks.shape, EMBEDDING)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, chunks, to_bytes)
        return [embedding, np.einsum("df,dfx->fx", back, seen), back.sum(axis=0), wrong @ active, wrong.sum(keepdims=True)]

    def train(self, texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
        """Fit all weights by Adam on small batches; the same texts in the same order give the same network."""
        rng, step = np.random.default_rng(seed), 0
        weights = [self.embedding, self.filters, self.floors, self.weights, self.offset]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                rows = [texts[i] for i in order[at : at + BATCH]]
                raw = np.frombuffer(b"".join(rows), np.uint8)
                slopes = self._gradients(raw, np.fromiter(map(len, rows), np.int64, len(rows)), labels[order[at : at + BATCH]])
                step += 1
                rate = RATE * (1 - epoch / epochs)
                for w, g, m, s in zip(weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training, to measure the network on it: a third of all, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each class, picked by a hash of their ids.

    Held-out documents, longer texts than ``LONGEST_SAMPLE`` bytes and other labels than 0 and 1 are left out.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    texts = docs.filter(F.octet_length("text") <= LONGEST_SAMPLE).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = texts.select("doc_id").join(known, "doc_id").distinct()
    picked = [usable.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # bounded by the sample's size
    rows = texts.join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.max("text").alias("text")).orderBy("doc_id", "quality").collect()
    return [r.text.encode() for r in rows], np.array([r.quality for r in rows], np.float32)


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text.

    Null texts count as empty and get the score of an empty text. Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text", PIECE_BYTES):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(part["text"]), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def text_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled documents, then score all: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good)."""
    docs = read_table(spark, tables_dir, "documents")
    network = ByteNetwork().train(*training_sample(docs, read_table(spark, tables_dir, "labels")))
    return score_documents(docs, network).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
