"""Connected components of a graph given as links, without collecting any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camflow.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` (smallest id reachable) for every id in ``links`` (``a, b``, distinct ids).

    Alternates two rewirings until every id links straight to its smallest:
    larger neighbours of a node move to its smallest neighbour, then smaller
    ones do. The number of rounds grows with the logarithm of the longest
    path, and each round is a shuffle of the links.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_smallest_neighbour(both), "a")
            .where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = _smallest_neighbour(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionAll(least.withColumnRenamed("least", "b")).distinct(), "component_links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = now
