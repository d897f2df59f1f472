"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists (name, function). A function takes (spark, docs, tables_dir) and returns the documents it
keeps, with the columns it was given; the last returns pieces of sequences instead. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import bpe, exact_dedup, near_duplicates, packing, passage_dedup, quality_rules
from pricevault.llm.frames import id_or_last
from pricevault.sources.tables import read_table, work_dir

ROW = ["_row_id", "_row_key"]


def _rows_of(docs: DataFrame, verdicts: DataFrame, once: bool = False) -> DataFrame:
    """The documents that verdicts name by ``doc_id`` and ``text_key``; ``once``: one row for each verdict."""
    keyed = docs.withColumns({ROW[0]: id_or_last("doc_id"), ROW[1]: F.xxhash64(F.coalesce("text", F.lit("")))})
    named = verdicts.select(id_or_last("doc_id").alias(ROW[0]), F.col("text_key").alias(ROW[1]))
    found = keyed.join(named, ROW, "left_semi")
    return (found.dropDuplicates(ROW) if once else found).select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _rows_of(docs, quality_rules.judge_documents(docs).filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that differ in white space alone, keep the longest."""
    return _rows_of(docs, exact_dedup.find_copies(docs).filter("kept"), once=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts: that with the smallest id."""
    return _rows_of(docs, near_duplicates.find_near_duplicates(docs).filter("kept"), once=True)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of nothing else go, texts without any stay as they are."""
    cleaned = passage_dedup.remove_repeated_passages(docs, carry=tuple(docs.columns))
    text = F.when(F.col("n_removed") == 0, F.col("carried.text")).otherwise(F.col("text"))
    left = cleaned.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(changed.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens, next to documents on the same subject."""
    return packing.pack_documents(docs, bpe.read_definition())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    base = work_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/{k}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
