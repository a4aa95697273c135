"""Choosing documents so that sources are mixed to target weights.

Weights form a tree of domains, languages and sources.  A token budget flows
down the tree by weight.  A branch that holds fewer tokens than its share leaves
a shortage; its siblings take that over first, and only what all of them
together cannot supply goes back to the level above.  Each source then yields
the first tokens of its documents in a seeded random order, epoch after epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leaves a mixture may have; their totals and budgets pass through the driver.
MAX_LEAVES = 100_000


def shares(budget: float, parts: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """Split ``budget`` over parts of (weight, capacity); shortages go to parts that still have room."""
    got = dict.fromkeys(parts, 0.0)
    open_parts = {k for k, (weight, room) in parts.items() if weight > 0 and room > 0}
    while open_parts and budget > 1e-9:
        total = sum(parts[k][0] for k in open_parts)
        full = {k for k in open_parts if parts[k][1] - got[k] <= budget * parts[k][0] / total}
        if not full:
            for k in open_parts:
                got[k] += budget * parts[k][0] / total
            return got
        for k in full:
            budget -= parts[k][1] - got[k]
            got[k] = parts[k][1]
        open_parts -= full
    return got


def leaf_budgets(
    supply: Mapping[tuple, float], budget: float, weights: Mapping[tuple, float], path: tuple = (),
) -> dict[tuple, float]:
    """Tokens that each leaf is to give, from what each can give.

    ``weights`` maps a path from the root to its weight among its siblings; a
    path it doesn't name weighs 1, and one that weighs 0 gives nothing.
    """
    if path in supply:
        return {path: budget}
    below: dict[tuple, dict[tuple, float]] = {}
    for leaf, tokens in supply.items():
        if all(weights.get(leaf[:i], 1.0) > 0 for i in range(1, len(leaf) + 1)):
            below.setdefault(leaf[: len(path) + 1], {})[leaf] = tokens
    split = shares(budget, {k: (weights.get(k, 1.0), sum(x.values())) for k, x in below.items()})
    return {leaf: tokens for k, x in below.items() for leaf, tokens in leaf_budgets(x, split[k], weights, k).items()}


def word_count(text: str = "text") -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def mix(
    docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple, float], share: float = 1.0, epochs: int = 1, seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Select documents so that their words follow the weights.

    ``tokens`` is the size of each document to use instead of its words, such as
    its token count, which also holds for scripts without spaces; null is 0.  The budget is ``share`` of all words; no document is taken more than
    ``epochs`` times.  Returns each selected row with its columns as they were in
    the struct ``doc``, its ``leaf`` (the values of ``levels``, null as an empty
    string) and the ``epoch`` that took it.  A leaf gives whole epochs and then
    the first documents of one more, as many as fit its budget.  Repeated rows
    have one place in the order and are taken together.  A leaf without any words
    gives all its documents once.
    """
    spark = docs.sparkSession
    leaf = F.array(*[F.coalesce(x.cast("string"), F.lit("")) for x in levels])
    row = F.xxhash64("doc_id", "text")
    size = word_count() if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    sizes = docs.select(leaf.alias("leaf"), row.alias("row"), size.alias("words")).checkpoint()
    totals = sizes.groupBy("leaf").agg(F.sum("words").alias("words")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"a mixture has at most {MAX_LEAVES} leaves; use coarser levels")
    supply = {tuple(x.leaf): x.words for x in totals}
    budgets = leaf_budgets({k: float(v * epochs) for k, v in supply.items()}, share * sum(supply.values()), weights)
    plan = []
    for k, words in supply.items():
        whole, rest = divmod(round(budgets.get(k, 0.0)), words) if words else (int(k in budgets), 0)
        plan.append((list(k), int(whole), int(rest)))
    plan = F.broadcast(spark.createDataFrame(plan, "leaf array<string>, whole int, rest long"))

    # The cut in each leaf's order: first the range of hashes that holds it, then the last row that fits.
    order = F.xxhash64("row", F.lit(seed), "whole")
    placed = sizes.join(plan, "leaf").select("leaf", "words", "rest", order.alias("place"))
    placed = placed.withColumn("range", F.shiftright("place", 52).cast("int"))
    ranges = placed.groupBy("leaf", "rest", "range").agg(F.sum("words").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("leaf").orderBy("range"))
    cut_range = ranges.withColumn("upto", upto).filter("upto > rest AND upto - words <= rest AND words > 0").select(
        "leaf", "range", (F.col("upto") - F.col("words")).alias("before"))
    inside = placed.join(F.broadcast(cut_range), ["leaf", "range"]).withColumn(
        "upto", F.col("before") + F.sum("words").over(Window.partitionBy("leaf").orderBy("place")))
    last = inside.groupBy("leaf", "range").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("last"))
    cuts = plan.join(last, "leaf", "left").withColumnRenamed("range", "cut")

    taken = docs.select(F.struct("*").alias("doc"), leaf.alias("leaf"), row.alias("row")).join(F.broadcast(cuts), "leaf")
    taken = taken.withColumn("place", order).withColumn(
        "more", F.coalesce((F.shiftright("place", 52) < F.col("cut")) | (F.col("place") <= F.col("last")), F.lit(False)))
    times = F.col("whole") + F.when(F.col("more") & (F.col("rest") > 0), 1).otherwise(0)
    return taken.withColumn("times", times).filter("times > 0").select(
        "doc", "leaf", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
