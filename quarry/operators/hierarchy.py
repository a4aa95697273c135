"""Management hierarchy walks over current employees.

Both walks are iterative Spark jobs whose number of rounds depends on the
depth of the hierarchy, not on the number of employees:

* :func:`management_chain_depth` uses pointer jumping - each round doubles the
  distance every unresolved employee's pointer has travelled, so a hierarchy
  of depth D resolves in about log2(D) rounds.  Employees on or leading into
  a cycle, or to an unknown manager, end up ``broken``.
* Joins on a manager id probe a lookup side with one row per id, so the top
  manager's hot id is split by AQE's skew-join handling without changing the
  answer; :func:`relational.skew_split_join` does the same explicitly for the
  single-pass joins elsewhere.
* :func:`manager_subtree_salary` aggregates bottom-up, one depth level per
  round: each level's totals are pre-aggregated per manager before moving up.

Every round's output is checkpointed (reliably, under ``spark.checkpoint.dir``)
so lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, fresh_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def management_chain_depth(current: DataFrame) -> DataFrame:
    """Per employee: ``depth`` below the top, ``top_emp_id`` reached, and ``broken``.

    A NULL ``manager_id`` marks a top (depth 0).  A chain that reaches an
    unknown manager id, or loops, gives NULL depth and top and ``broken`` true.
    """
    checkpoint_root(current.sparkSession)
    emp = current.select("emp_id", "manager_id")
    ids = emp.select(F.col("emp_id").alias("_id"), F.lit(True).alias("_exists"))
    first = _cut(emp.join(ids, F.col("manager_id") == F.col("_id"), "left"))

    # Resolved rows: (emp_id, depth, top_emp_id, broken).
    tops = first.filter(F.col("manager_id").isNull()).select(
        "emp_id", F.lit(0).alias("depth"), F.col("emp_id").alias("top_emp_id"), F.lit(False).alias("broken")
    )
    dangling = first.filter(
        F.col("manager_id").isNotNull()
        & (F.col("_exists").isNull() | (F.col("manager_id") == F.col("emp_id")))
    ).select(
        "emp_id", F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("string").alias("top_emp_id"), F.lit(True).alias("broken"),
    )
    resolved = _cut(tops.unionByName(dangling))
    # Open rows: (emp_id, anc, dist) - anc is the ancestor ``dist`` steps up.
    open_rows = _cut(
        first.filter(
            F.col("manager_id").isNotNull() & F.col("_exists").isNotNull()
            & (F.col("manager_id") != F.col("emp_id"))
        ).select("emp_id", F.col("manager_id").alias("anc"), F.lit(1).alias("dist"))
    )
    parts = [resolved]
    while not open_rows.isEmpty():
        # Look up each pointer's target among all resolved rows and the open rows.
        done = parts_union(parts).select(
            F.col("emp_id").alias("_t"), F.col("depth").alias("_d"),
            F.col("top_emp_id").alias("_top"), F.col("broken").alias("_b"),
        )
        hop = open_rows.select(
            F.col("emp_id").alias("_t"), F.col("anc").alias("_anc2"), F.col("dist").alias("_dist2")
        )
        # A top manager is a hot pointer target; the lookup side holds one row
        # per id, so AQE's skew-join split of the pointer side is exact.
        step = open_rows.join(done, F.col("anc") == F.col("_t"), "left").drop("_t").join(
            hop, F.col("anc") == F.col("_t"), "left"
        ).drop("_t")
        newly = _cut(
            step.filter(F.col("_b").isNotNull()).select(
                "emp_id",
                F.when(~F.col("_b"), F.col("dist") + F.col("_d")).cast("int").alias("depth"),
                F.when(~F.col("_b"), F.col("_top")).alias("top_emp_id"),
                F.col("_b").alias("broken"),
            )
        )
        open_rows = _cut(
            step.filter(F.col("_b").isNull()).select(
                "emp_id", F.col("_anc2").alias("anc"), (F.col("dist") + F.col("_dist2")).alias("dist")
            )
        )
        if newly.isEmpty():
            break
        parts.append(newly)
    looping = open_rows.select(
        "emp_id", F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("string").alias("top_emp_id"), F.lit(True).alias("broken"),
    )
    return parts_union(parts).unionByName(looping)


def parts_union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manager_subtree_salary(current: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Per manager: headcount and exact salary total of everyone below, any level.

    Only employees whose chain is not broken take part.  Level ``d`` totals
    ``(1 + n_below, salary + salary_below)`` are summed per manager to give
    level ``d - 1``'s totals, from the deepest level up.
    """
    chains = chains if chains is not None else management_chain_depth(current)
    spark = current.sparkSession
    # Stored by depth, so that each round reads its own level only.
    stored = fresh_dir(spark, "levels")
    nodes = current.select("emp_id", "manager_id", "salary").join(
        chains.filter(~F.col("broken")).select("emp_id", "depth"), ["emp_id"], "inner")
    nodes.write.partitionBy("depth").parquet(stored)
    nodes = spark.read.schema(nodes.schema).parquet(stored)
    max_depth = nodes.agg(F.max("depth")).first()[0]
    if not max_depth:
        return spark.createDataFrame([], "emp_id string, n_below bigint, salary_below double")
    below = None
    levels = []
    for d in range(max_depth, 0, -1):
        level = nodes.filter(F.col("depth") == d)
        if below is not None:
            level = level.join(below, ["emp_id"], "left")
        else:
            level = level.withColumn("n_below", F.lit(0).cast("bigint")).withColumn(
                "salary_below", F.lit(0).cast("decimal(38,2)")
            )
        below = _cut(
            level.groupBy(F.col("manager_id").alias("emp_id")).agg(
                F.sum(1 + F.coalesce(F.col("n_below"), F.lit(0))).cast("bigint").alias("n_below"),
                F.sum(F.col("salary") + F.coalesce(F.col("salary_below"), F.lit(0))).cast(
                    "decimal(38,2)").alias("salary_below"),
            )
        )
        levels.append(below)
    out = parts_union(levels)
    return out.select("emp_id", "n_below", F.col("salary_below").cast("double").alias("salary_below"))
