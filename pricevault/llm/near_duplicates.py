"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Two sets can only be similar enough if they share an element among the first few of each, in any order that
all sets use. Candidates must pass this test under several orders: the first finds them, the others are
applied when their sets meet, and only then is the similarity computed. Before sets are fetched at all, pairs
that merely share a passage are ruled out by small bitmaps that bound how much two sets can share. All orders put elements that a large
part of the corpus has last, by a count sketch of fixed size, so common passages hardly ever bring texts together.

Equal sets are one node from the start. Where many different sets share an element, each is held against
their hub first, the set with the most such elements: in a family of copies that is one near the original, which
links to almost all. The sets that such an element still leaves in different components are matched once more, now
with the elements first that the fewest of them have. Variants of one text that aren't similar enough begin with what
is their own, so they no longer meet. So no link that matters is lost, and no family lists all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import arrays
from pricevault.llm.components import connected_components
from pricevault.llm.exchange import PACKED, pack, unpack, unpack_once
from pricevault.llm.frames import id_or_last, id_or_null, in_few_tasks, shard_count
from pricevault.sources.tables import read_table, reliable_checkpoint

SKETCH_BITS = 24
FILTER_BITS = 26
CROWD = 6
SHARED = np.dtype([("key", np.uint64), ("times", np.uint32)])  # times: how many sets have the element
SALTS = [np.uint64(s) for s in (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0)]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) pairs without repeats, in order. Shorter texts are one shingle as a whole."""
    found = arrays.words(column, lower=True)
    hashes, counts = found.hashes(), found.counts
    places, text = arrays.gram_places(counts, found.firsts, size)
    keys = [arrays.gram_hashes(hashes, size)[places]]
    texts = [text]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        texts.append(short)
        keys.append(arrays.gram_hashes(hashes, n)[found.firsts[short]])
    text, key = np.concatenate(texts), np.concatenate(keys)
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
    return text[fresh], key[fresh]


def _digests(text: np.ndarray, key: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of every text's set, and a hash of the set as a whole (positive; 0 for an empty set)."""
    sizes = np.bincount(text, minlength=n)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(arrays.mix(key + SALTS[0]), dtype=np.uint64)])
    whole = arrays.mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)) >> np.uint64(1)
    return sizes, np.where(sizes > 0, np.maximum(whole, 1), 0).astype(np.int64)


def _bitmaps(key: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, which residues of its hashes occur an odd number of times; one or two bits an element."""
    out, at = [], 0
    for n in sizes.tolist():
        bits = max(64, 1 << n.bit_length())
        places = (key[at : at + n] & np.uint64(bits - 1)).astype(np.int64)
        out.append(np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes())
        at += n
    return out


def _most_shared(a: bytes, n_a: int, b: bytes, n_b: int) -> int:
    """The most elements that two sets can share: each differing bit stands for one that they don't."""
    if len(a) < len(b):
        a, b = b, a
    x, bits = int.from_bytes(a, "little"), 8 * len(a)
    while bits > 8 * len(b):  # halving a bitmap gives the one with half the residues
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    return (n_a + n_b - (x ^ int.from_bytes(b, "little")).bit_count()) // 2


def _ranks(key: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """Places of shingles in one of the orders that all sets use."""
    return (common[(key >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (arrays.mix(key ^ SALTS[order]) >> np.uint64(8))


def _prefix_size(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """So many first elements that similar sets must share one of them."""
    return n + (-percent * n // 100) + 1


def _shard_of(key: np.ndarray, shards: int) -> np.ndarray:
    return (key & np.uint64(0x7FFFFFFF)).astype(np.int64) % shards


def _speak_once(node: np.ndarray) -> np.ndarray:
    """Marks one text of each node, so that equal sets are sent once."""
    once = np.zeros(len(node), bool)
    once[np.unique(node, return_index=True)[1]] = True
    return once


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document (``doc_id``, ``text_key``, ``n``, ``node``, ``bitmap``), and rows that count common shingles (``bin``, ``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        names = ["doc_id", "text_key", "n", "node", "bitmap", "bin"]
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                text, key = shingle_sets(part["text"], size)
                np.add.at(counts, (key >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
                n, node = _digests(text, key, len(part))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(n), pa.array(node), pa.array(_bitmaps(key, n), pa.binary()), pa.nulls(len(n), pa.int32())], names)
        often = np.flatnonzero(counts > 8 + 4 * counts.mean())
        none = pa.nulls(len(often), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(counts[often].astype(np.int64)), none, pa.nulls(len(often), pa.binary()), pa.array(often.astype(np.int32))], names)

    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    return reliable_checkpoint(keyed.mapInArrow(run, "doc_id long, text_key long, n long, node long, bitmap binary, bin int"))


def _common(described: DataFrame) -> np.ndarray:
    """For each sketch bin how common its shingles are: 0, or the power of two by which it passes the mean."""
    mean = max((described.filter("bin is null").agg(F.sum("n")).first()[0] or 0) / (1 << SKETCH_BITS), 1)
    table = np.zeros(1 << SKETCH_BITS, np.uint8)
    totals = described.filter("bin is not null").groupBy("bin").agg(F.sum("n").alias("n")).filter(F.col("n") > 4 * mean)
    for row in totals.collect():  # at most one row for each of the sketch's bins
        table[row["bin"]] = min(int(np.log2(row["n"] / mean)), 200)
    return table


def _pairs_in_shard(node: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (a, b) of nodes that share a key in small groups, and (node, key) of the crowded ones."""
    order = np.lexsort((node, key))
    node, key = node[order], key[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    node, key = node[fresh], key[fresh]
    starts = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
    sizes = np.diff(np.append(starts, len(key)))
    crowded = np.repeat(sizes > CROWD, sizes)
    pairs = [np.empty((2, 0), np.int64)]
    for k in range(1, CROWD):
        same = np.flatnonzero((key[k:] == key[:-k]) & ~crowded[k:])
        pairs.append(np.stack([node[same], node[same + k]]))
    both = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return both[0], both[1], node[crowded], key[crowded]


def _candidates(docs: DataFrame, common: np.ndarray, size: int, percent: int, shards: int) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) that share a first element, and (``a``, ``key``) rows of crowded elements."""
    table = docs.sparkSession.sparkContext.broadcast(common)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                text, key = shingle_sets(part["text"], size)
                n, node = _digests(text, key, len(part))
                rank = _ranks(key, table.value, 0)
                order = np.lexsort((rank, text))
                text, key = text[order], key[order]
                place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                first = (place < _prefix_size(n, percent)[text]) & _speak_once(node)[text]
                yield pa.RecordBatch.from_arrays(pack(_shard_of(key[first], shards), node[text[first]], key[first]), ["shard", "owners", "counts", "keys"])

    def meet(table: pa.Table) -> pa.Table:
        a, b, node, key = _pairs_in_shard(*unpack(table))
        names = ["a", "b", "key"]
        return pa.concat_tables([
            pa.table([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], names),
            pa.table([pa.array(node), pa.nulls(len(node), pa.int64()), pa.array(key.astype(np.int64))], names),
        ])

    found = docs.select("text").mapInArrow(ask, PACKED).groupBy("shard").applyInArrow(meet, "a long, b long, key long")
    return in_few_tasks(reliable_checkpoint(found))


def _hub_pairs(crowds: DataFrame) -> DataFrame:
    """Each node of a crowded element with the one among them that has the most crowded elements."""
    scored = crowds.join(crowds.groupBy("node").agg(F.count("*").alias("score")), "node")
    hubs = scored.groupBy("key").agg(F.max(F.struct("score", "node"))["node"].alias("hub"))
    ends = F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")
    return crowds.join(hubs, "key").filter("node != hub").select(*ends)


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose sizes and bitmaps allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, n, y, m in zip(*(batch[c].to_pylist() for c in ("x", "n", "y", "m"))):
                shared = _most_shared(x, n, y, m)
                kept.append(100 * shared >= percent * (n + m - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sized = pairs.join(nodes.select(F.col("node").alias("a"), "n"), "a").join(nodes.select(F.col("node").alias("b"), F.col("n").alias("m")), "b")
    sized = sized.filter(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))  # before the wider bitmaps travel
    mapped = sized.join(nodes.select(F.col("node").alias("a"), F.col("bitmap").alias("x")), "a").join(nodes.select(F.col("node").alias("b"), F.col("bitmap").alias("y")), "b")
    return in_few_tasks(reliable_checkpoint(mapped.select("a", "b", "x", "n", "y", "m").mapInArrow(run, "a long, b long")))


def _likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is in ``ids``, and a few others, without moving any text.

    The ids are marked in a bit table of fixed size (8 MB), which is broadcast. More ids than it can tell apart let
    more other rows through.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)) + 1
    place = F.bitmap_bit_position("_bit")
    marks = ids.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (place / 8).cast("int") + 1, 1)), 16, 10).cast("long")
    hashed = docs.withColumn("_bit", bit).withColumn("_bucket", F.bitmap_bucket_number("_bit"))
    return hashed.join(F.broadcast(marks), "_bucket").filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns)


def _texts_of(docs: DataFrame, described: DataFrame, nodes: DataFrame) -> DataFrame:
    """Texts among which every node of ``nodes`` has one at least; some are of other nodes."""
    speakers = described.filter("bin is null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node", "left_semi")
    return _likely_rows(docs, speakers).select("text")


def _node_sets(docs: DataFrame, described: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The shingle hashes of every node in ``pairs``, read from one of its documents."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                text, key = shingle_sets(part["text"], size)
                n, node = _digests(text, key, len(part))
                yield pa.RecordBatch.from_arrays([pa.array(node), arrays.as_blobs(key, np.concatenate([[0], np.cumsum(n)]))], ["node", "shingles"])

    sets = _texts_of(docs, described, nodes).mapInArrow(run, "node long, shingles binary")
    return reliable_checkpoint(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def _rare_firsts(texts: DataFrame, nodes: DataFrame, size: int, percent: int, shards: int) -> DataFrame:
    """The first elements of ``nodes`` (``node``, ``n``, ``component``) when those that the fewest texts have come first.

    Returns the columns of ``nodes`` with ``key`` and ``place``, the number of elements before it. Elements that only one
    node has take their places, but are left out. They are counted exactly, in shards, by 32 bits of their hash and the
    shard; elements that agree in these have the same key, which can only add candidates.
    """
    names = ["shard", "owners", "counts", "keys"]

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                text, key = shingle_sets(part["text"], size)
                _, node = _digests(text, key, len(part))
                once = _speak_once(node)[text]
                yield pa.RecordBatch.from_arrays(pack(_shard_of(key[once], shards), node[text[once]], (key[once] >> np.uint64(32)).astype(np.uint32)), names)

    def count(table: pa.Table) -> pa.Table:
        node, key = unpack_once(table, np.uint32)
        order = np.argsort(key, kind="stable")
        node, key = node[order], key[order]
        starts = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
        times = np.diff(np.append(starts, len(key)))
        times = np.repeat(times, times)
        shared = np.empty(int((times > 1).sum()), SHARED)
        shared["key"] = key[times > 1].astype(np.uint64) | np.uint64(table["shard"][0].as_py() << 32)
        shared["times"] = times[times > 1]
        node = node[times > 1]
        return pa.table(pack(node % shards, node, shared), names)

    def place(asked: pa.Table, told: pa.Table) -> pa.Table:
        asked = asked.sort_by("node")
        ids, n = asked["node"].to_numpy(), asked["n"].to_numpy()
        node, shared = unpack(told, SHARED)
        known = np.isin(node, ids)
        owner, shared = np.searchsorted(ids, node[known]), shared[known]
        order = np.lexsort((shared["key"], shared["times"], owner))
        owner, key = owner[order], shared["key"][order]
        counts = np.bincount(owner, minlength=len(ids))
        places = np.arange(len(owner)) + (n - np.cumsum(counts))[owner]  # the node's own elements come before
        first = places < _prefix_size(n, percent)[owner]
        return asked.select(["node", "n", "component"]).take(pa.array(owner[first])).append_column("key", pa.array(key[first].astype(np.int64))).append_column("place", pa.array(places[first]))

    told = texts.mapInArrow(tell, PACKED).groupBy("shard").applyInArrow(count, PACKED)
    asked = nodes.withColumn("shard", (F.col("node") % shards).cast("int"))
    return asked.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(place, "node long, n long, component long, key long, place long")


def _still_apart(rows: DataFrame) -> DataFrame:
    """Those rows whose ``key`` occurs in more than one ``component``."""
    keys = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("key")
    return rows.join(keys, "key", "left_semi")


def _pairs_apart(firsts: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes in different components that share a first element, with room for enough others behind it."""
    firsts = in_few_tasks(reliable_checkpoint(_still_apart(firsts)))
    one, two = (firsts.select("key", *(F.col(c).alias(f"{n}_{c}") for c in ("node", "component", "n", "place"))) for n in "ab")
    # similar sets have all they share at or behind their first common element: as much must be left there in both
    room = F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place")) * (100 + percent)
    apart = (F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component")) & (room >= percent * (F.col("a_n") + F.col("b_n")))
    return one.join(two, "key").filter(apart).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Those pairs that share a first element under every order and are similar enough."""
    table = pairs.sparkSession.sparkContext.broadcast(common)

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        for order in range(1, len(SALTS)):
            firsts = [np.sort(_ranks(s, table.value, order))[: _prefix_size(len(s), percent)] for s in (a, b)]
            if not len(np.intersect1d(*firsts, assume_unique=True)):
                return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= percent * (len(a) + len(b) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(batch["x"], batch["y"])]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    return with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def find_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id reachable over similar texts), ``text_key``
    and ``kept``, true for the least (id, key) of each component.

    Texts are lower-cased (A-Z) and compared by their sets of ``size``-word shingles; a shorter text is one
    shingle. Texts without words, and null texts, are similar to nothing. A null id is larger than all others.
    Repeated rows stay. Shingles are compared by 64-bit hash. Other columns are ignored.
    """
    docs = docs.select(id_or_last("doc_id").alias("doc_id"), "text")
    described = _describe(docs, size)
    common = _common(described)
    shards = shard_count(docs)
    found = _candidates(docs, common, size, percent, shards)
    nodes = in_few_tasks(described.filter("bin is null"), 10_000).dropDuplicates(["node"]).select("node", "n", "bitmap")
    nodes = in_few_tasks(reliable_checkpoint(nodes), 10_000)
    crowds = found.filter("key is not null").select(F.col("a").alias("node"), "key")
    pairs = _plausible(found.filter("key is null").select("a", "b").union(_hub_pairs(crowds)).distinct(), nodes, percent)
    links = reliable_checkpoint(_verified(pairs, _node_sets(docs, described, pairs, size), common, percent))
    components = in_few_tasks(reliable_checkpoint(connected_components(links)))

    # nodes that a crowded element still leaves in different components: match them by their rare elements
    placed = crowds.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = reliable_checkpoint(_still_apart(placed).select("node", "component").distinct().join(nodes.select("node", "n"), "node"))
    if not apart.isEmpty():
        firsts = reliable_checkpoint(_rare_firsts(_texts_of(docs, described, apart), apart, size, percent, shards))
        rest = _plausible(_pairs_apart(firsts, percent), nodes, percent).join(pairs, ["a", "b"], "left_anti")
        if not rest.isEmpty():
            more = _verified(rest, _node_sets(docs, described, rest, size), common, percent)
            joined = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = reliable_checkpoint(connected_components(joined.union(more)))

    members = described.filter("bin is null").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = reliable_checkpoint(members)
    least = members.filter("node != 0").groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("least"))
    named = members.join(least, "component", "left").withColumn("component_id", F.coalesce("least.doc_id", "doc_id"))
    kept = F.coalesce(F.struct("doc_id", "text_key") == F.col("least"), F.lit(True))
    return named.select(
        id_or_null("doc_id").alias("doc_id"), F.col("n").alias("n_shingles"), id_or_null("component_id").alias("component_id"), "text_key", kept.alias("kept")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or by steps."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key", "kept")
