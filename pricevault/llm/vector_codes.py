"""Compress vectors to 16 bytes: each sixteenth of a vector becomes the number of the nearest of 64 codebook entries.

The nearest entry is found by slicing. Along each dimension the entries of a codebook are sorted, and every
place in that order has a 64-bit mask of the entries before it. A part's distance to a likely entry is the
radius: what is nearer lies within it along every dimension. The masks at both ends of that range give the
entries in it, and those of all dimensions, ANDed, leave few candidates, which are measured exactly.

All arithmetic is in whole numbers (components times 256, rounded down), so results don't depend on the order
of rows, tasks or additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm.frames import id_or_last
from pricevault.sources.tables import read_table, reliable_checkpoint

PARTS = 16
ENTRIES = 64
SCALE = 256
#: Scaled components beyond this bound count as the bound, so that sums of squares stay below 2 ** 63.
LARGEST = 2**25
ROWS_AT_ONCE = 8192


class Codebook:
    """Up to 64 entries for one part of the vectors, with the masks that find those near a point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point, the mask of entries at most ``radius`` away along every dimension."""
        found = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            first = np.searchsorted(self.sorted[:, d], points[:, d] - radius, side="left")
            last = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            found &= self.before[last, d] ^ self.before[first, d]
        return found

    def _guess(self, points: np.ndarray) -> np.ndarray:
        """An entry that is near along the dimension in which the entries differ most."""
        d = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        at = np.searchsorted(self.sorted[:, d], points[:, d]).clip(max=len(self.entries) - 1)
        return np.argsort(self.entries[:, d], kind="stable")[at]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, of equally near ones the first, and its squared distance."""
        best = self._guess(points)
        error = ((points - self.entries[best]) ** 2).sum(axis=1)
        radius = np.ceil(np.sqrt(error.astype(np.float64))).astype(np.int64) + 1
        left = self.candidates(points, radius)
        rows = np.arange(len(points))
        while len(rows):  # take the lowest candidate of every point that has one left
            lowest = left & (~left + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (distance < error[rows]) | ((distance == error[rows]) & (entry < best[rows]))
            best[rows[better]], error[rows[better]] = entry[better], distance[better]
            left ^= lowest
            rows, left = rows[left != 0], left[left != 0]
        return best, error


def _scaled(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).clip(-LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Rows whose vector is present and holds finite numbers only."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.filter(F.col(column).isNotNull() & ~F.exists(column, bad)).select(F.col(id_column).cast("long").alias("vec_id"), F.col(column).alias("vector"), "label")


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    if rows.shape[1] % PARTS:
        raise ValueError(f"vectors of {rows.shape[1]} components can't be cut into {PARTS} equal parts")
    return np.split(rows, PARTS, axis=1)


def _sum_parts(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[tuple]:
    """Of each part's entries: how many parts are nearest to it, and their sum (one row each, added up in the tasks first)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                for total, book, part in zip(sums, books, _parts(_scaled(batch["vector"].slice(at, ROWS_AT_ONCE)))):
                    entry, _ = book.nearest(part)
                    np.add.at(total, entry, np.column_stack([np.ones(len(part), np.int64), part]))
        for k, total in enumerate(sums):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), k), "entry": used, "sums": total[used].tolist()})

    partial = vectors.select("vector").mapInArrow(run, "part long, entry long, sums array<long>")
    size = codebooks[0].shape[1] + 1
    return partial.groupBy("part", "entry").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(size)]).collect()


def train_codebooks(vectors: DataFrame, rounds: int = 2) -> list[np.ndarray]:
    """Codebooks from the result of :func:`usable_vectors`; empty without vectors.

    They start as the parts of the 64 vectors with the smallest ids (fewer if there are no more). In each round
    every part goes to its nearest entry, and each entry becomes the mean of its parts, rounded down.
    """
    first = vectors.orderBy(id_or_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return []
    codebooks = _parts(_scaled(pa.array([r[0] for r in first], pa.list_(pa.float64()))))
    for _ in range(rounds):
        moved = [b.copy() for b in codebooks]
        for part, entry, count, *sums in _sum_parts(vectors, codebooks):
            moved[part][entry] = [s // count for s in sums]
        codebooks = moved
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error``, the squared distance to what they stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                found = [book.nearest(part) for book, part in zip(books, _parts(_scaled(rows["vector"])))]
                codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
                binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARTS), len(rows), [None, pa.py_buffer(codes.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], binary, pa.array(sum(e for _, e in found))], ["vec_id", "label", "codes", "error"])

    return vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector").mapInArrow(run, "vec_id long, label long, codes binary, error long")


def compress_vectors(vectors: DataFrame, rounds: int = 2) -> DataFrame:
    """Train codebooks on all vectors and encode them: ``vec_id``, ``codes``, ``error``, ``label_error``, ``codebooks``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows without a vector, or
    with components that are null or not finite, are left out. Repeated rows stay. ``label_error`` adds up the
    errors of all rows with the same label, of those without one together. ``codebooks`` (the same in every row)
    lists the components of all entries by part and entry. Vectors must have one length, a multiple of 16.
    """
    usable = usable_vectors(vectors)
    codebooks = train_codebooks(usable, rounds)
    if not codebooks:
        return vectors.sparkSession.createDataFrame([], "vec_id long, codes binary, error long, label_error long, codebooks string")
    encoded = reliable_checkpoint(encode_vectors(usable, codebooks))
    by_label = encoded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    joined = encoded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    written = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return joined.select("vec_id", "codes", "error", "label_error", F.lit(written).alias("codebooks"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings in hexadecimal digits, with their errors and a digest of the codebooks."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.sha2(F.col("codebooks").cast("binary"), 256).alias("codebooks_sha256")
    )
