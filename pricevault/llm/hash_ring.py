"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a ring. A row lands on an arc by the hash of its id and belongs to the arc's
shard, unless that shard is full: then it goes on clockwise to the next shard with room. Shards may hold
equal numbers of rows (one apart where the rows don't divide evenly), so balance is guaranteed while most
rows stay where plain hashing puts them. Only the row counts of arcs, a fixed number, decide how many rows
of each arc go where; rows then find their place by rank within their arc.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricevault.sources.tables import read_table, reliable_checkpoint

ARC_BITS = 12
CELL_BITS = 16


def ring(shards: int, points: int = 64) -> np.ndarray:
    """The shard that owns each of the ring's arcs: that of the next virtual node clockwise."""
    size = 1 << ARC_BITS
    nodes = sorted((int.from_bytes(hashlib.sha256(f"{s}/{p}".encode()).digest()[:4]) % size, s) for s in range(shards) for p in range(points))
    at = np.searchsorted([place for place, _ in nodes], np.arange(size))
    return np.array([s for _, s in nodes])[at % len(nodes)]


def fill(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Spans of ranks by arc: (arc, first rank, rows, shard, rows that the shard already has).

    First every shard takes the rows of its own arcs up to its bound; what is left travels clockwise.
    """
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken, at, spans = [0] * shards, [0] * len(counts), []

    def put(arc: int, shard: int) -> None:
        rows = min(int(counts[arc]) - at[arc], room[shard] - taken[shard])
        if rows > 0:
            spans.append((arc, at[arc], rows, shard, taken[shard]))
            at[arc] += rows
            taken[shard] += rows

    for arc in range(len(counts)):
        put(arc, int(owners[arc]))
    for arc in range(len(counts)):
        ahead = arc
        while at[arc] < counts[arc]:
            ahead = (ahead + 1) % len(counts)
            put(arc, int(owners[ahead]))
    return spans


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per row: ``doc_id``, ``size`` (text bytes and 1), ``text_crc32``, ``shard`` and its ``slot`` there.

    Null texts have no bytes; rows with a null id are placed by their text. Repeated rows are rows like any
    other. Slots count from 0 without gaps in every shard. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(key, 64 - ARC_BITS).cast("int").alias("arc"),
        # cells cut an arc into parts that one task can rank; rows with equal ids spread over them
        F.pmod(F.hash(key, F.monotonically_increasing_id()), F.lit(1 << CELL_BITS)).alias("cell"),
    )
    rows = reliable_checkpoint(rows)
    counts = np.zeros(1 << ARC_BITS, np.int64)
    for r in rows.groupBy("arc").count().collect():  # at most 2 ** ARC_BITS rows
        counts[r["arc"]] = r["count"]
    cells_per_arc = int(min(1 << CELL_BITS, max(1, counts.max() // 50_000)))
    rows = rows.withColumn("cell", F.col("cell") % cells_per_arc)
    sizes = rows.groupBy("arc", "cell").count()
    before = F.sum("count").over(Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("arc", "cell", F.coalesce(before, F.lit(0)).alias("before"))
    in_cell = F.row_number().over(Window.partitionBy("arc", "cell").orderBy("doc_id", "text_crc32", "size"))
    ranked = rows.withColumn("rank", in_cell - 1).join(sizes, ["arc", "cell"]).withColumn("rank", F.col("rank") + F.col("before"))
    spans = docs.sparkSession.createDataFrame(fill(counts, ring(shards), shards), "arc int, first long, rows long, shard int, base long")
    spans = spans.groupBy("arc").agg(F.collect_list(F.struct("first", "rows", "shard", "base")).alias("spans"))  # at most one for each shard
    span = F.filter("spans", lambda s: (F.col("rank") >= s["first"]) & (F.col("rank") < s["first"] + s["rows"]))[0]
    return (
        ranked.join(F.broadcast(spans), "arc").withColumn("span", span)
        .select("doc_id", "size", "text_crc32", F.col("span.shard").alias("shard"), (F.col("span.base") + F.col("rank") - F.col("span.first")).alias("slot"))
    )


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
