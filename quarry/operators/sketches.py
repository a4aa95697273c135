"""Approximate summaries of the weather feed: distinct counts, quantiles, heavy hitters.

All three are mergeable aggregates: every task builds a small sketch of its
rows, and only sketches cross the shuffle, whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.weather import ingest_observations, valid_observations


def approx_distinct_stations_by_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations with valid readings, per year.

    Repeated lines cannot change a distinct count, so no de-duplication runs.
    """
    return (
        valid_observations(lines, ["year", "station"], dedup=False)
        .groupBy("year")
        .agg(F.approx_count_distinct("station", rsd).cast("double").alias("n_stations_approx"))
    )


def approx_temperature_quantiles_by_year(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles and 99th percentile per year.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of about ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("temperature", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        valid_observations(lines, ["year", "temperature"])
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "year", "n",
            *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        )
    )


def heavy_hitter_stations(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all distinct lines, with their counts.

    Counts per station are combined in every task before the shuffle (one row
    per station per task), so the hot station costs no more than any other;
    the threshold is then applied against the total.  The counts are exact,
    which meets any approximation bound.
    """
    per_station = ingest_observations(lines, ["station"]).groupBy("station").agg(F.count(F.lit(1)).alias("est_lines"))
    # One row per station: the table is bounded by the station catalogue, so
    # the total can be taken with a single-partition window.
    total = F.sum("est_lines").over(Window.partitionBy())
    return (
        per_station.withColumn("_total", total)
        .filter(F.col("est_lines") >= F.col("_total") * F.lit(min_share))
        .select("station", "est_lines")
    )
