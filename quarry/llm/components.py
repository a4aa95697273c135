"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.skew import join_counted
from quarry.session import fresh_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table under the checkpoint folder.

    A checkpoint keeps the estimated size of its plan, and estimates multiply with
    every join, which soon slows down planning.  A table has the size of its files.
    """
    path = fresh_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to the smallest node around it."""
    both = edges.select("a", "b")
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    least = least.select("a", F.least("a", "m").alias("m"), "n")
    if larger:
        tied = join_counted(both.filter("b > a"), least, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = join_counted(both, least, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = tied.unionByName(least.select("a", F.col("m").alias("b")))
    return tied.filter("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every edge ties a node without any other edge to the smallest node of its component."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (longs a, b) with the smallest node of its component: node, label.

    Each round re-ties large and then small neighbours to the smallest node seen,
    which at least halves the distance to it; the rounds end when every node has
    one edge, to its label.  Every round is stored under the checkpoint folder.
    """
    now = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(now):
        now = stored(_star(now, larger=True))
        now = stored(_star(now, larger=False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
