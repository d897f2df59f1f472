"""Remove passages that an earlier document already has.

Every run of ``window`` words is a passage. A word goes if it lies in a passage that also occurs in a
document with a smaller id. Passages are judged on the input, so the order of removals doesn't matter. What
stays keeps its white space; only that between two removed words goes with them.

Tasks hash all passages of their texts and send each distinct one with its smallest document id to a shard
chosen by the hash. Shards find the first owner over the whole corpus and answer only documents that come
later. A passage that fills a third of the corpus thus reaches its shard once per slice of input.
Passages are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pricevault.llm import arrays
from pricevault.llm.exchange import PACKED, pack, unpack
from pricevault.llm.frames import id_or_last, id_or_null, shard_count
from pricevault.sources.tables import read_table


def _passages(column: pa.Array, window: int) -> tuple[arrays.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts; of each passage the first word, the text it is in, and the hash."""
    found = arrays.words(column)
    places, text = arrays.gram_places(found.counts, found.firsts, window)
    return found, places, text, arrays.gram_hashes(found.hashes(), window)[places]


def _later_owners(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, owner) pairs in order, and which of them have an earlier owner."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.diff(keys, prepend=~keys[:1]) != 0
    fresh = new_key | (np.diff(owners, prepend=0) != 0)
    return owners[fresh], keys[fresh], ~new_key[fresh]


def _owned(owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for each (owner, passage) pair."""
    return keys ^ arrays.mix(owners.astype(np.uint64))


def _clean_slice(part: pa.RecordBatch, repeated: np.ndarray, window: int) -> pa.RecordBatch:
    """Drop the words that repeated passages cover."""
    found, places, text, keys = _passages(part["text"], window)
    hit = places[np.isin(_owned(part["doc_id"].to_numpy()[text], keys), repeated)]
    depth = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(depth, hit, 1)
    np.add.at(depth, hit + window, -1)
    kept = np.cumsum(depth[:-1]) == 0
    sums = np.concatenate([[0], np.cumsum(kept)])[found.firsts]
    _, offsets = arrays.utf8(part["text"])
    edge = np.zeros(len(kept) + 1, bool)
    edge[found.firsts] = True
    edge[1:-1] |= kept[1:] != kept[:-1]
    first, last = ~kept & edge[:-1], ~kept & edge[1:]  # words that begin and end a run of removed ones
    steps = np.zeros(len(found.raw) + 1, np.int8)
    steps[found.starts[first]] = 1
    steps[found.ends[last]] -= 1
    stays = np.cumsum(steps[:-1], dtype=np.int8) == 0
    bounds = np.concatenate([[0], np.cumsum(stays)])[offsets]
    texts = arrays.as_blobs(found.raw[stays], bounds).cast(pa.string())
    columns = [part[n] for n in part.schema.names if n not in ("shard", "text")]
    n_kept = np.diff(sums)
    names = [n for n in part.schema.names if n not in ("shard", "text")]
    return pa.RecordBatch.from_arrays([*columns, texts, pa.array(found.counts), pa.array(found.counts - n_kept)], [*names, "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 13, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``doc_id``, ``text`` (without the removed words), ``n_words`` and ``n_removed``.

    Null texts have no words and give an empty text. A null id counts as later than all others. Rows that
    share an id are one document here, so they don't remove each other's passages. Columns named in
    ``carry`` are returned unchanged in a struct ``carried``.
    """
    shards = shard_count(docs) | 1  # odd, so that ids with a common power of two spread as well
    source = docs.select(id_or_last("doc_id").alias("doc_id"), "text", F.struct(F.lit(0).alias("_"), *carry).alias("carried"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                _, _, text, keys = _passages(part["text"], window)
                owners, keys, later = _later_owners(part["doc_id"].to_numpy()[text], keys)
                for known in (False, True):
                    rows = later == known
                    to = (keys[rows] >> np.uint64(33)).astype(np.int64) % shards
                    columns = pack(to, owners[rows], keys[rows])
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([known] * len(columns[0]), pa.bool_())], ["shard", "owners", "counts", "keys", "known"])

    def answer(table: pa.Table) -> pa.Table:
        asked = unpack(table.filter(pc.invert(table["known"])))
        owners, keys, later = _later_owners(*asked)
        told = unpack(table.filter(table["known"]))
        owners, keys = np.concatenate([owners[later], told[0]]), np.concatenate([keys[later], told[1]])
        return pa.table(pack(owners % shards, owners, keys), ["shard", "owners", "counts", "keys"])

    fields = [f for f in source.schema.fields if f.name != "text"]
    out_arrow = to_arrow_schema(out := T.StructType([*fields, T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))

    def clean(texts: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = np.unique(_owned(*unpack(answers)))
        parts = [_clean_slice(p, repeated, window) for b in texts.to_batches() for p in arrays.slices(b, "text")]
        return pa.Table.from_batches(parts) if parts else out_arrow.empty_table()

    asked = source.select("doc_id", "text").mapInArrow(ask, f"{PACKED}, known boolean")
    answers = asked.groupBy("shard").applyInArrow(answer, PACKED)
    placed = source.withColumn("shard", F.pmod("doc_id", F.lit(shards)).cast("int"))
    cleaned = placed.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(clean, out)
    return cleaned.withColumn("doc_id", id_or_null("doc_id"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of 13 words that earlier documents have, as counts and a digest of the words left."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
