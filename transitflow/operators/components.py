"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.plans.workspace import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns a and b) with its component's smallest node: columns node, component.

    Each round hangs a node's larger neighbours under its smallest one, then
    does the same with what hangs under each node, so that even a long chain
    takes a logarithmic number of rounds.  Rounds are written to the checkpoint
    folder, and only counts come back.  Loops and repeated edges do no harm.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    tree = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    kind = tree.schema
    seen = None
    for step in range(1_000):
        path = f"{folder}/{step}"
        tree.distinct().write.parquet(path)
        tree = spark.read.schema(kind).parquet(path)
        now = tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            alone = edges.where("a = b").select("a", "b").distinct().join(tree, "a", "left_anti")
            return tree.union(tree.select("b", "b").distinct()).union(alone.join(tree.select("b"), "b", "left_anti").select("b", "b")).toDF("node", "component")
        seen = now
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tree = large.join(least, "a").select("b", "m").union(least).toDF("a", "b").where("a <> b")
    raise RuntimeError("components did not settle")
