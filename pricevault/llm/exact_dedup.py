"""Exact deduplication through an extendible-hash index kept as shared files.

Texts are equal when nothing but white space tells them apart. The index has one entry for each distinct
text, filed by the leading bits of a 64-bit key. Its directory starts with one bucket; while a bucket holds
too many entries the directory doubles there and the bucket splits by one more bit. One task owns one bucket
file. Texts whose 64-bit keys collide are chained under the key and told apart by the bytes of their SHA-256
digest, so the texts themselves never move. Copies are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricevault.llm.frames import id_or_last, id_or_null
from pricevault.llm.quality_rules import SPACES
from pricevault.sources.tables import read_table, reliable_checkpoint, work_dir

DIRECTORY_BITS = 14


def _split_buckets(slots: dict[int, int], most: int) -> list[tuple[int, int]]:
    """(directory slot, bucket) for every slot: split overfull buckets until they fit or have one slot."""
    placed, open_buckets = [], [(0, DIRECTORY_BITS)]
    while open_buckets:
        prefix, free_bits = open_buckets.pop()
        inside = range(prefix << free_bits, (prefix + 1) << free_bits)
        if free_bits and sum(slots.get(s, 0) for s in inside) > most:
            open_buckets += [(2 * prefix, free_bits - 1), (2 * prefix + 1, free_bits - 1)]
        else:
            placed += [(s, inside.start) for s in inside if s in slots]
    return placed


def write_index(keyed: DataFrame, path: str, bucket_rows: int) -> DataFrame:
    """Write one entry for each distinct text into bucket files under ``path``, and read them back."""
    entries = keyed.groupBy("key", "text_sha256").agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), "doc_id", "row")).alias("best"))
    entries = reliable_checkpoint(entries.withColumn("slot", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")))
    counts = {r["slot"]: r["count"] for r in entries.groupBy("slot").count().collect()}  # at most 2 ** DIRECTORY_BITS rows
    directory = entries.sparkSession.createDataFrame(_split_buckets(counts, bucket_rows), "slot int, bucket int")
    entries.join(F.broadcast(directory), "slot").repartition("bucket").write.partitionBy("bucket").parquet(path)
    return entries.sparkSession.read.schema(T.StructType([*entries.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)


def find_copies(docs: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (without white space) and
    ``text_key`` (a hash of the text as it is).

    Of equal texts the row with the most characters stays, then the smallest id, then any one of them. Null
    texts count as empty, and a null id as larger than all others. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, SPACES, "")
    keyed = docs.select(
        id_or_last("doc_id").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.length(text).alias("chars"),
        F.sha2(bare.cast("binary"), 256).alias("text_sha256"),
        F.xxhash64(bare).alias("key"),
        F.xxhash64(text).alias("text_key"),
    )
    keyed = reliable_checkpoint(keyed)  # fixes the row numbers
    index = write_index(keyed, work_dir(docs.sparkSession, "text-index"), bucket_rows)
    found = index.select("key", "text_sha256", "group_size", "best")
    return keyed.join(found, ["key", "text_sha256"]).select(
        id_or_null("doc_id").alias("doc_id"),
        id_or_null("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document is in, and whether it is the one that stays."""
    return find_copies(read_table(spark, tables_dir, "documents")).drop("text_key")
