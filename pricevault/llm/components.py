"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.frames import in_few_tasks
from pricevault.sources.tables import reliable_checkpoint


def _towards_least(links: DataFrame, larger_only: bool, tasks: int) -> DataFrame:
    """Link every node's neighbours to the least node next to it (Kiveris et al., 2014).

    ``larger_only``: larger neighbours of each node, the "large star"; else the node and its smaller ones.
    ``tasks``: how many tasks suit the number of links, so that a few links aren't dealt over many small files.
    """
    sides = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        sides = sides.union(links.select("b", "a"))
    else:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = sides.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    near = sides.join(least, "node")
    moved = near.filter(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = near.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.filter("a != b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in a link (``a``, ``b``); the component is its least node."""
    links = in_few_tasks(reliable_checkpoint(links.select("a", "b").filter("a != b").distinct()))
    tasks, seen = max(1, links.rdd.getNumPartitions()), None
    while True:
        links = reliable_checkpoint(_towards_least(_towards_least(links, True, tasks), False, tasks))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
