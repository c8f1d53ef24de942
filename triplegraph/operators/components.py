"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplegraph.session import temporary_tables, work_path, written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns a, b).

    Columns: id, component.  Ids may have any type that can be ordered.

    Links point from the larger id to the smaller.  Each round first ties all
    smaller neighbours of an id to the least of them, then lets every link skip
    to the least neighbour of its target, so paths shrink by half or more
    whatever the order of their ids, and end as stars around the smallest id.
    The least neighbours are written before they are joined: adaptive execution
    can then split the links of a hub.  Nothing but a count and a checksum
    reaches the driver, and only the result's table stays.
    """
    spark = links.sparkSession
    path = work_path(spark, "components")
    with temporary_tables(spark):
        found = _stars(links)
        found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _stars(links: DataFrame) -> DataFrame:
    links = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(links)
    while True:
        least = _least(links)
        tied = links.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        ).select("col.*").where("a != b")
        links = written(tied.distinct(), "links")
        beyond = _least(links).select(F.col("a").alias("b"), "least")
        links = written(links.join(beyond, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _least(links: DataFrame) -> DataFrame:
    return written(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")


def _state(links: DataFrame) -> tuple:
    """Equal for two tables only if they hold the same links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
