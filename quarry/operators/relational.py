"""General relational building blocks shared by the weather and payroll operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is broadcast to every task.  Above it the
# join falls back to a shuffle join (which AQE may still turn into a
# broadcast once it has measured the real size).
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Many-to-one join against a lookup table with one row per key.

    The lookup side is broadcast only after its row count has been checked
    against ``max_broadcast_rows`` (one small counting job); a larger lookup
    side is joined by shuffle instead.  The lookup must have unique keys, so
    the join never multiplies rows of ``left``.
    """
    n = right.count()
    side = F.broadcast(right) if n <= max_broadcast_rows else right
    return left.join(side, on, how)


# A key holding at least this share of a join's rows is handled as hot.
HOT_KEY_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Candidate values of ``key`` that hold at least ``share`` of the rows of ``df``.

    One pass of Spark's frequent-items sketch: every value above ``share`` is
    returned, together with possibly a few below it, and never more than
    about ``1 / share`` values - so the list brought to the driver is bounded
    whatever the data size.
    """
    row = df.select(key).stat.freqItems([key], support=share).first()
    return [v for v in (row[0] if row else []) if v is not None]


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    condition: Column | None = None,
    share: float = HOT_KEY_SHARE,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    right_unique: bool = False,
    hot: list | None = None,
) -> DataFrame:
    """Equi-join that splits off the keys holding a large share of ``left``.

    Rows of ``left`` whose key is hot are joined against a broadcast of only
    the ``right`` rows with those keys (checked against ``max_broadcast_rows``
    unless ``right_unique`` says ``right`` has one row per key, which bounds
    it by the number of hot keys);
    all other rows take an ordinary shuffle join.  No task receives a hot key's
    rows in one piece, with or without adaptive skew handling, and the answer
    equals the plain join.  Finding the hot keys costs one extra pass over
    ``left``; with adaptive skew-join handling on, a plain join is the cheaper
    choice.  ``how`` is ``inner`` or ``left``.  ``hot`` passes
    keys already found by :func:`hot_keys`, to share one detection pass
    between joins on the same key.
    """
    on = F.col(left_key) == F.col(right_key)
    if condition is not None:
        on = on & condition
    hot = hot if hot is not None else hot_keys(left, left_key, share)
    if not hot:
        return left.join(right, on, how)
    right_hot = right.filter(F.col(right_key).isin(hot))
    if not right_unique and right_hot.count() > max_broadcast_rows:
        return left.join(right, on, how)
    is_hot = F.coalesce(F.col(left_key).isin(hot), F.lit(False))
    hot_part = left.filter(is_hot).join(F.broadcast(right_hot), on, how)
    cold_part = left.filter(~is_hot).join(right.filter(~F.col(right_key).isin(hot)), on, how)
    return hot_part.unionByName(cold_part)


def _split_hot_keys(df: DataFrame, key: str, order: list[str], ranges: int = 64) -> tuple[DataFrame, list]:
    """``df`` with ``_range``: a hot key's rows in up to ``ranges`` consecutive runs of ``order``, 0 for other keys.

    The runs end at rows drawn evenly from those of the hot keys (the smallest
    hashes of their positions), so at most ``ranges`` positions reach the driver.
    Returns the hot keys too, of which there are about ``1 / HOT_KEY_SHARE`` at most.
    """
    hot = hot_keys(df, key)
    if not hot:
        return df.withColumn("_range", F.lit(0)), hot
    is_hot, at = F.col(key).isin(hot), F.struct(*order)
    drawn = df.filter(is_hot).select(*order).orderBy(F.xxhash64(*order)).limit(ranges - 1).collect()
    ends = F.array(*[F.struct(*[F.lit(row[c]).cast(df.schema[c].dataType).alias(c) for c in order]) for row in drawn])
    run = F.size(F.filter(ends, lambda end: end < at))
    return df.withColumn("_range", F.when(is_hot, run).otherwise(0)), hot


def running_sums(df: DataFrame, key: str, order: list[str], sums: dict[str, str]) -> DataFrame:
    """``df`` with sums over the rows of its ``key`` up to and including each row, in ``order``.

    ``sums`` maps columns to the names of their sums.  A key that holds a large
    share of the rows is summed in several ranges at once.
    """
    split, hot = _split_hot_keys(df, key, order)
    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = split.withColumns({name: F.sum(c).over(so_far) for c, name in sums.items()})
    if hot:
        earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        totals = split.filter(F.col(key).isin(hot)).groupBy(key, "_range").agg(
            *[F.sum(c).alias(f"_{name}") for c, name in sums.items()])
        before = totals.select(key, "_range", *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums.values()])
        summed = summed.join(F.broadcast(before), [key, "_range"], "left").withColumns(
            {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums.values()})
    return summed.select(*df.columns, *sums.values())


def number_in_order(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``df`` with each row's position (1, 2, 3 ...) among the rows of its ``key``, in ``order``."""
    return running_sums(df.withColumn("_one", F.lit(1)), key, order, {"_one": name}).select(*df.columns, name)


def last_before(
    rows: DataFrame, states: DataFrame, row_key: str, state_key: str, order: list[str], values: dict[str, str]
) -> DataFrame:
    """As-of join: each of ``rows`` with the ``values`` of the last state of its key that comes before it.

    ``row_key`` and ``state_key`` name the key on either side, ``order`` columns that
    both sides have, and ``values`` maps columns of ``states`` to the names they get.
    A state at the very place of a row is not before it.  A row without an earlier
    state, or without a key, gets NULLs; no row is dropped or repeated.

    Both sides go through one shuffle by key and one sort.  A key with a large
    share of them is cut into ranges of ``order``; the last state of each range,
    a few thousand rows in all, is carried into the next by a broadcast.
    """
    own = F.struct(*rows.columns)
    state = F.struct(*[F.col(c).alias(name) for c, name in values.items()])
    asked = rows.select(F.col(row_key).alias("_key"), *order, F.lit(0).alias("_is_state"), own.alias("_row"))
    given = states.filter(F.col(state_key).isNotNull()).select(
        F.col(state_key).alias("_key"), *order, F.lit(1).alias("_is_state"), state.alias("_state"))
    both, hot = _split_hot_keys(asked.unionByName(given, allowMissingColumns=True), "_key", order)
    so_far = Window.partitionBy("_key", "_range").orderBy(*order, "_is_state").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_found", F.last("_state", ignorenulls=True).over(so_far)).filter("_is_state = 0")
    if hot:
        latest = both.filter(F.col("_key").isin(hot)).groupBy("_key", "_range").agg(
            F.max_by("_state", F.when(F.col("_state").isNotNull(), F.struct(*order))).alias("_state"))
        earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        carried = latest.select("_key", "_range", F.last("_state", ignorenulls=True).over(earlier).alias("_carried"))
        found = found.join(F.broadcast(carried), ["_key", "_range"], "left").withColumn(
            "_found", F.coalesce("_found", "_carried"))
    return found.select("_row.*", *[F.col(f"_found.{name}").alias(name) for name in values.values()])


def latest_per_key(
    df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]
) -> DataFrame:
    """One row per key: the values of the row that is last in ``order_cols`` order.

    ``max_by`` is an ordinary aggregate, so partial aggregation runs before the
    shuffle and a hot key collapses to one row per task.
    """
    order = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    packed = F.struct(*order_cols, *value_cols)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_cols + value_cols
                         if c not in keys])
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows of each group under ``order`` (``row_number``), ties broken arbitrarily.

    Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each task
    sends at most ``n`` rows per group - a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank`` (1 + rows strictly ahead) is at most ``k``; ties all kept.

    With an empty ``group`` this is a global top-k with ties.  A partial
    ``WindowGroupLimit`` runs before the shuffle in both cases.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def value_positions(
    freq: DataFrame, group: list[str], value: str, weight: str, buckets: int = 64
) -> DataFrame:
    """Exact ascending positions of the distinct values of each group.

    ``freq`` holds one row per (group, value) with a ``weight`` (its number of
    occurrences).  Adds ``_before`` (total weight of smaller values),
    ``_distinct_before`` (number of smaller values), ``_total`` and
    ``_n_distinct`` (per group).

    A group's values are first cut into up to ``buckets`` ranges at
    approximate quantiles of the group, so a group holding a third of all
    values is ranked by many tasks at once; per-range totals (at most
    ``buckets`` rows per group) then give each range its exact offset.
    ``buckets=1`` skips the cut: right when the value domain itself is small
    (a few thousand distinct values per group at most).
    """
    if buckets <= 1:
        w = Window.partitionBy(*group).orderBy(value)
        w_all = Window.partitionBy(*group)
        return freq.select(
            *freq.columns,
            F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            (F.row_number().over(w) - 1).alias("_distinct_before"),
            F.sum(weight).over(w_all).alias("_total"),
            F.count(F.lit(1)).over(w_all).alias("_n_distinct"),
        )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = freq.groupBy(*group).agg(F.percentile_approx(value, probs, 1000).alias("_cuts"))
    v = F.col(value)
    bucketed = freq.join(cuts, group, "left").withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: c < v))
    ).drop("_cuts")
    w_local = Window.partitionBy(*group, "_b").orderBy(value)
    local = bucketed.select(
        "*",
        F.coalesce(F.sum(weight).over(w_local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_lw"),
        (F.row_number().over(w_local) - 1).alias("_ld"),
    )
    sizes = bucketed.groupBy(*group, "_b").agg(F.sum(weight).alias("_bw"), F.count(F.lit(1)).alias("_bd"))
    w_off = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group)
    offsets = sizes.select(
        *group, "_b",
        F.coalesce(F.sum("_bw").over(w_off), F.lit(0)).alias("_ow"),
        F.coalesce(F.sum("_bd").over(w_off), F.lit(0)).alias("_od"),
        F.sum("_bw").over(w_all).alias("_total"),
        F.sum("_bd").over(w_all).alias("_n_distinct"),
    )
    return local.join(offsets, [*group, "_b"]).select(
        *[c for c in freq.columns],
        (F.col("_ow") + F.col("_lw")).alias("_before"),
        (F.col("_od") + F.col("_ld")).alias("_distinct_before"),
        "_total",
        "_n_distinct",
    )


def exact_median(
    df: DataFrame, group: list[str], value: str, n_col: str = "n", out_col: str = "median",
    buckets: int = 64,
) -> DataFrame:
    """Exact median of ``value`` per group, as double.

    Values are first counted per (group, value) - a partial aggregate, so a hot
    group shrinks to its distinct values before any shuffle - and the middle
    one or two values are then found from exact positions
    (:func:`value_positions`), which split a hot group over many tasks.
    """
    freq = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    pos = value_positions(freq, group, value, "_c", buckets)
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    upto = F.col("_before") + F.col("_c")
    hit_lo = (F.col("_before") < lo) & (upto >= lo)
    hit_hi = (F.col("_before") < hi) & (upto >= hi)
    picked = pos.filter(hit_lo | hit_hi).groupBy(*group).agg(
        F.first("_total").alias(n_col),
        F.max(F.when(hit_lo, F.col(value))).alias("_lo"),
        F.max(F.when(hit_hi, F.col(value))).alias("_hi"),
    )
    return picked.select(
        *group, n_col, ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast("double").alias(out_col)
    )


def dense_rank_desc(df: DataFrame, group: list[str], value: str, rank_col: str) -> DataFrame:
    """Each row with the dense rank of its ``value`` within its group, largest first.

    The rank is the number of distinct values in the group greater than or
    equal to the row's; it is computed over the distinct (group, value) pairs
    with :func:`value_positions` and joined back on both columns.
    """
    levels = df.filter(F.col(value).isNotNull()).select(*group, value).distinct().withColumn("_w", F.lit(1))
    pos = value_positions(levels, group, value, "_w")
    ranks = pos.select(*group, value, (F.col("_n_distinct") - F.col("_distinct_before")).cast("int").alias(rank_col))
    return df.join(ranks, [*group, value], "left")


# --------------------------------------------------------------------------
# Sorts
# --------------------------------------------------------------------------


def partitioned_sort(df: DataFrame, key: str, n: int = 30) -> DataFrame:
    """``n`` partitions by key hash, each ascending by key; equal keys share one."""
    return df.repartition(n, key).sortWithinPartitions(key)


def total_order_sort(df: DataFrame, key: str, n: int = 30, tiebreak: Column | None = None) -> DataFrame:
    """At most ``n`` range partitions that, read in order, ascend by key.

    Range bounds come from Spark's sample of the keys.  ``tiebreak`` (a
    deterministic column such as a hash of the row) lets one heavily repeated
    key spread over several partitions instead of landing in one task.
    """
    if tiebreak is None:
        return df.repartitionByRange(n, key).sortWithinPartitions(key)
    return (
        df.withColumn("_tb", tiebreak)
        .repartitionByRange(n, F.col(key), F.col("_tb"))
        .sortWithinPartitions(key, "_tb")
        .drop("_tb")
    )


def secondary_sort(df: DataFrame, group: str, order: list[Column], n: int | None = None) -> DataFrame:
    """Rows of a group together in one partition, groups ascending, rows in ``order``."""
    parts = df.repartition(n, group) if n else df.repartition(group)
    return parts.sortWithinPartitions(F.col(group), *order)
