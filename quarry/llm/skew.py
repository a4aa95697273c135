"""A shuffle join that spreads very common keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys treated as common: the most frequent ones, so any other has at most 1/1000 of all rows.
COMMON = 1000
#: Tasks that share the rows of one common key.
SPREAD = 256


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Inner or left join of ``rows`` with ``counted``, which has one row per key and its frequency in ``n``.

    The rows of a common key are dealt over SPREAD parts by ``spread_by``, and
    the key's one row in ``counted`` is repeated for each part.  Keys of equal
    frequency are ranked by their values, so both sides choose the same ones.
    """
    common = F.broadcast(counted.orderBy(F.desc("n"), *keys).limit(COMMON).select(*keys, F.lit(SPREAD).cast("long").alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    left = rows.join(common, keys, "left").withColumn("part", F.pmod(F.col(spread_by), parts)).drop("parts")
    right = counted.join(common, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return left.join(right, [*keys, "part"], how).drop("part")
