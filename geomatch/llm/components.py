"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.session import RunDir


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node it is connected with.

    Returns ``node`` and ``root``; roots themselves are left out, and so are
    loops. Edges are rewired to smaller neighbours, in turn from the side of the
    larger and of the smaller nodes, until all lead straight to a root. That
    takes about as many steps as the logarithm of the number of nodes. Each
    step's edges are written to the shared folder, so a lost executor doesn't
    bring back earlier steps.
    """
    spark, run = edges.sparkSession, RunDir(edges.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        rows.where("a != b").distinct().write.parquet(run.path(name))
        kept = spark.read.parquet(run.path(name))
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def to_least(rows: DataFrame) -> DataFrame:
        """For every node with its neighbours: the least of them all."""
        return rows.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))

    now, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    step = 0
    while True:
        step += 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(to_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = to_least(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now, new = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))), str(step))
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
