"""Learned summaries of the weather feed: climate clusters and gap filling.

Both are derived from one small table of sums and counts per station, month and
hour, so fitting reads the observations once.  Readings outside
``PLAUSIBLE`` pass the feed's own quality rule but can't be air temperatures
(-999.9 degrees, for example); neither model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import relational
from quarry.operators.weather import ingest_observations, valid_observations
from quarry.session import checkpoint_root

MONTHS = list(range(1, 13))

#: Lowest and highest air temperature to learn from, in tenths of a degree.
PLAUSIBLE = (-950, 650)


def temperature_cells(valid: DataFrame) -> DataFrame:
    """Sum (``total``) and number (``n``) of plausible temperatures per station, month and hour, stored."""
    checkpoint_root(valid.sparkSession)
    return valid.filter(F.col("temperature").between(*PLAUSIBLE)).groupBy("station", "month", "hour").agg(
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n")
    ).checkpoint(eager=True)


def _mean(total: str = "total") -> Column:
    return F.sum(total) / F.sum("n")


def station_monthly_profiles(lines: DataFrame) -> DataFrame:
    """Per station: mean temperature of each calendar month, in 12 columns.

    A month without readings takes the station's overall mean, so every
    station gets a full profile.  Stations without a plausible reading have none.
    """
    cells = temperature_cells(valid_observations(lines, ["station", "month", "hour", "temperature"]))
    month = lambda m, c: F.sum(F.when(F.col("month") == m, F.col(c)))
    return cells.groupBy("station").agg(
        _mean().alias("annual_mean"), F.sum("n").alias("n_obs"),
        *[F.coalesce(month(m, "total") / month(m, "n"), _mean()).alias(f"m{m:02d}") for m in MONTHS],
    )


def station_climate_clusters(lines: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster stations by their monthly mean temperature profile (k-means).

    Columns: ``station``, ``cluster``, ``annual_mean``, ``seasonal_range``
    (warmest minus coldest monthly mean) and ``n_obs``.  Profiles are
    compared as they are, in tenths of a degree, so both the level and the
    seasonal swing separate clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # One row per station: checkpointed so the count, k-means and the final
    # assignment read it without aggregating the observations again.
    checkpoint_root(lines.sparkSession)
    prof = station_monthly_profiles(lines).checkpoint(eager=True)
    cols = [f"m{m:02d}" for m in MONTHS]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof)
    n_stations = vec.count()
    if n_stations == 0:
        return prof.sparkSession.createDataFrame(
            [], "station string, cluster int, annual_mean double, seasonal_range double, n_obs bigint"
        )
    model = KMeans(k=min(k, n_stations), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    return out.select(
        "station",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("annual_mean").cast("double").alias("annual_mean"),
        (F.greatest(*cols) - F.least(*cols)).cast("double").alias("seasonal_range"),
        "n_obs",
    )


def fit_gap_fill_model(valid: DataFrame) -> dict[str, DataFrame]:
    """Additive model: station mean + station-by-month offset + hour-of-day offset.

    Returns the three effect tables plus the global mean, each the mean of what
    the effects before it leave over.  All follow from the stored table of
    ``temperature_cells``, whose size is bounded by the station catalogue.
    """
    cells = temperature_cells(valid)
    station = cells.groupBy("station").agg(_mean().alias("s_mean"))
    month = cells.groupBy("station", "month").agg(_mean().alias("m_mean"))
    season = month.join(station, ["station"]).select("station", "month", (F.col("m_mean") - F.col("s_mean")).alias("m_off"))
    left_over = cells.join(month, ["station", "month"]).withColumn("rest", F.col("total") - F.col("n") * F.col("m_mean"))
    hour = left_over.groupBy("hour").agg(_mean("rest").alias("h_off"))
    return {"global": cells.agg(_mean().alias("g_mean")), "station": station, "season": season, "hour": hour}


def predict_temperature(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Add ``estimate`` (tenths of a degree) to rows with station, month and hour."""
    g = model["global"].first()["g_mean"]
    out = relational.lookup_join(rows, model["station"], ["station"], how="left")
    out = relational.lookup_join(out, model["season"], ["station", "month"], how="left")
    out = relational.lookup_join(out, model["hour"], ["hour"], how="left")
    est = (
        F.coalesce(F.col("s_mean"), F.lit(g))
        + F.coalesce(F.col("m_off"), F.lit(0.0))
        + F.coalesce(F.col("h_off"), F.lit(0.0))
    )
    return out.withColumn("estimate", est.cast("double")).drop("s_mean", "m_off", "h_off")


def temperature_gap_fill(lines: DataFrame) -> DataFrame:
    """Fill missing or rejected temperatures with the model's estimate.

    Fits on valid, plausible observations and returns every observation that is not
    valid: ``station``, ``observed_at``, ``year``, ``quality``, the original
    ``temperature``, ``filled_temperature`` (rounded estimate, tenths of a
    degree) and ``estimate``.
    """
    obs = ingest_observations(
        lines, ["station", "observed_at", "year", "month", "hour", "quality", "temperature", "valid"]
    )
    model = fit_gap_fill_model(obs.filter(F.col("valid")))
    gaps = obs.filter(~F.col("valid")).select(
        "station", "observed_at", "year", "month", "hour", "quality", "temperature"
    )
    filled = predict_temperature(model, gaps)
    return filled.select(
        "station", "observed_at", "year", "quality", "temperature",
        F.round("estimate").cast("int").alias("filled_temperature"),
        "estimate",
    )
