"""Previous/next row of the same key in a total order, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to one task. One asset can
hold a large share of all quotes, so these helpers split each key's rows into time buckets:

1. per (key, bucket), the last (or first) row's values by a partially aggregated ``max_by``/``min_by``
   -- one row per key and bucket, combined map-side so a hot key ships one row per task;
2. over those bucket summaries, the previous (next) non-empty bucket of the key. This window holds one
   row per bucket of the key, bounded by the time span, not by the data volume;
3. that neighbour is added to the bucket as one synthetic row sorting before (after) the bucket's
   rows, and ``lag``/``lead`` run over ``partitionBy(key, bucket)``: many small windows, one shuffle.

Input that is already partitioned by (key, bucket) skips the union: windows run in place and the
bucket edges are joined back on (key, bucket).

The bucket column must never decrease along the order (e.g. the hour of the first order column).
Rows tied in the order must carry equal values (e.g. repeated deliveries of one quote).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions.calendar import time_bucket
from pricevault.sources.tables import reliable_checkpoint

_BUCKET = "__bucket"
_EDGE = "__edge"
_HAS = "__has"
_SYN = "__synthetic"


def _neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    bucket: Column | str,
    prefix: str,
    has_col: str,
    forward: bool,
    partitioned: bool,
) -> DataFrame:
    order = list(order)
    values = list(values)
    keys = list(keys)
    # A bucket given by name is used as is (keeping any partitioning on it); an expression is added.
    if isinstance(bucket, str):
        b_col, with_bucket = bucket, df
    else:
        b_col, with_bucket = _BUCKET, df.withColumn(_BUCKET, bucket)
    shift = F.lead if forward else F.lag
    w_b = Window.partitionBy(*keys).orderBy(b_col)
    edge_struct = F.struct(*[F.col(v).alias(v) for v in values])

    if not partitioned:
        # Bucket edges by a partially aggregated max_by/min_by (one row per task and bucket crosses the
        # network), shifted to the neighbouring bucket and injected there as one synthetic row that sorts
        # before (looking back) or after (looking forward) the bucket's own rows. The input is then
        # shuffled once, by (key, bucket), and no windowed data is read twice.
        pick = F.min_by if forward else F.max_by
        edges = with_bucket.groupBy(*keys, b_col).agg(pick(edge_struct, F.struct(*order)).alias(_EDGE))
        synth = (
            edges.select(*keys, b_col, shift(F.col(_EDGE)).over(w_b).alias(_EDGE))
            .filter(F.col(_EDGE).isNotNull())
            .select(*keys, b_col, *[F.col(_EDGE)[v].alias(v) for v in values], F.lit(True).alias(_SYN))
        )
        u = with_bucket.withColumn(_SYN, F.lit(False)).unionByName(synth, allowMissingColumns=True)
        syn_first = F.col(_SYN).asc() if forward else F.col(_SYN).desc()
        w = Window.partitionBy(*keys, b_col).orderBy(syn_first, *order)
        out = u.withColumn(_HAS, shift(F.lit(True)).over(w))
        for v in values:
            out = out.withColumn(prefix + v, shift(F.col(v)).over(w))
        out = out.filter(~F.col(_SYN)).withColumn(has_col, F.col(_HAS).isNotNull())
        dropped = [_SYN, _HAS] + ([] if isinstance(bucket, str) else [_BUCKET])
        return out.drop(*dropped)

    # Input already partitioned by (key, bucket): the windows need no shuffle, so the edges are taken
    # from the windowed rows and joined back on (key, bucket).
    w_in = Window.partitionBy(*keys, b_col).orderBy(*order)
    back = F.lag if forward else F.lead
    inner = with_bucket.withColumn(_HAS, shift(F.lit(True)).over(w_in)).withColumn(
        "__is_edge", back(F.lit(True)).over(w_in).isNull()
    )
    for v in values:
        inner = inner.withColumn(prefix + v, shift(F.col(v)).over(w_in))
    edges = inner.filter(F.col("__is_edge")).select(*keys, b_col, edge_struct.alias(_EDGE))
    edges = edges.select(*keys, b_col, shift(F.col(_EDGE)).over(w_b).alias(_EDGE))
    joined = inner.join(edges, on=[*keys, b_col], how="left")
    in_bucket = F.col(_HAS).isNotNull()
    out = joined
    for v in values:
        out = out.withColumn(prefix + v, F.when(in_bucket, F.col(prefix + v)).otherwise(F.col(_EDGE)[v]))
    out = out.withColumn(has_col, in_bucket | F.col(_EDGE).isNotNull())
    dropped = [_EDGE, _HAS, "__is_edge"] + ([] if isinstance(bucket, str) else [_BUCKET])
    return out.drop(*dropped)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    bucket: Column | str,
    prefix: str = "prev_",
    has_col: str = "has_prev",
    partitioned: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each value column, taken from the previous row of the same key.

    ``has_col`` is true when such a row exists. Order columns are ascending with nulls first; pass
    non-null sort expressions where a different null order is wanted. ``partitioned`` says the input
    is already hash-partitioned by (keys, bucket column), as a checkpoint of such data is.
    """
    return _neighbours(df, keys, order, values, bucket, prefix, has_col, False, partitioned)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    bucket: Column | str,
    prefix: str = "next_",
    has_col: str = "has_next",
    partitioned: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each value column, taken from the next row of the same key."""
    return _neighbours(df, keys, order, values, bucket, prefix, has_col, True, partitioned)


def with_latest(
    events: DataFrame, states: DataFrame, keys: Sequence[str], time: str, value: str, bucket_seconds: int = 60
) -> DataFrame:
    """Add to every event the latest state of its key: a join by time, without a range join.

    ``states`` has the keys, ``time`` and a column ``value``, which events gain; it is null before a key's first
    state. A state counts from its very instant on. Events and states are sorted together per key and time bucket,
    so a busy key is spread over many tasks; what held when a bucket begins comes from one row per key and bucket.
    """
    keys = list(keys)
    kind = "__kind"  # 0: held when the bucket begins, 1: a new state, 2: an event
    asked = events.withColumns({_BUCKET: time_bucket(time, bucket_seconds), kind: F.lit(2)})
    given = states.select(*keys, time, value).withColumns({_BUCKET: time_bucket(time, bucket_seconds), kind: F.lit(1)})
    last_given = given.groupBy(*keys, _BUCKET).agg(F.max_by(value, time).alias(value))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    held = (
        last_given.unionByName(asked.select(*keys, _BUCKET).distinct().withColumn(kind, F.lit(0)), allowMissingColumns=True)
        .withColumn(value, F.last(value, ignorenulls=True).over(earlier))
        .filter(F.col(kind).isNotNull() & F.col(value).isNotNull())
    )
    together = asked.unionByName(given, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(kind) != 0, time, kind).rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).filter(F.col(kind) == 2)
    return found.drop(_BUCKET, kind)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a global order without funnelling rows through one task.

    The rows are range-partitioned and sorted; each row's id from ``monotonically_increasing_id``
    keeps its place within its partition. The per-partition row counts (one row per partition, so a
    proven-small broadcast) give each partition's offset. Offsets and rows come from one checkpoint:
    a sort that runs twice may cut its partitions differently each time.
    """
    sorted_df = reliable_checkpoint(
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    counts = sorted_df.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    offsets = counts.select(
        "__part",
        "__first",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    out = sorted_df.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__mid") - F.col("__first") + 1).cast("long")
    )
    return out.drop("__part", "__mid", "__first", "__off")


def with_prior_max(
    df: DataFrame, order: Sequence[Column], value: Column, bucket: Column, out: str
) -> DataFrame:
    """Add ``out`` = greatest ``value`` over all rows strictly before each row in a global order.

    Rows are split by ``bucket`` (never decreasing along the order): a running max inside each bucket,
    plus the running max of earlier buckets' maxima over one row per bucket.
    """
    with_bucket = df.withColumn(_BUCKET, bucket).withColumn("__v", value)
    w_in = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = with_bucket.withColumn("__in", F.max("__v").over(w_in))
    per_bucket = with_bucket.groupBy(_BUCKET).agg(F.max("__v").alias("__bmax"))
    w_b = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(_BUCKET, F.max("__bmax").over(w_b).alias("__before"))
    joined = inner.join(before, _BUCKET, "left")
    best = F.when(F.col("__in").isNull(), F.col("__before")).when(
        F.col("__before").isNull(), F.col("__in")
    ).otherwise(F.greatest("__in", "__before"))
    return joined.withColumn(out, best).drop(_BUCKET, "__v", "__in", "__before")
