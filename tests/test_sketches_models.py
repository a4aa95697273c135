"""Approximate summaries within their stated bounds; learned models on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import models, sketches, weather
from quarry.sources.tables import read_table
from tests.lines import WEATHER_SCHEMA, ncdc_line, weather_rows


def test_approx_distinct_stations_within_five_percent(spark, sf01):
    lines = read_table(spark, sf01, "weather_lines")
    exact = {r.year: r.n_stations for r in weather.distinct_stations_by_year(lines).collect()}
    approx = {r.year: r.n_stations_approx for r in sketches.approx_distinct_stations_by_year(lines).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_quantiles_within_rank_error(spark, sf01):
    lines = read_table(spark, sf01, "weather_lines")
    values: dict[int, list[int]] = {}
    for r in weather.valid_observations(lines).select("year", "temperature").collect():
        values.setdefault(r.year, []).append(r.temperature)
    for r in sketches.approx_temperature_quantiles_by_year(lines).collect():
        vs = values[r.year]
        n = len(vs)
        assert r.n == n
        for qv, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            assert v in vs
            assert sum(x < v for x in vs) <= qv * n + 0.01 * n
            assert sum(x <= v for x in vs) >= qv * n - 0.01 * n


def test_heavy_hitters_bounds(spark, sf01):
    lines = read_table(spark, sf01, "weather_lines")
    counts = {r.station: r.n for r in weather.ingest_observations(lines).groupBy("station")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    got = {r.station: r.est_lines for r in sketches.heavy_hitter_stations(lines).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_climate_clusters_recover_planted_climates(spark):
    # Made-up stations of three climates: always hot, always cold, and strongly seasonal.
    def temperature(station: int, month: int) -> int:
        return [300, -200, 100 - 40 * abs(month - 7)][station % 3] + station

    values = [ncdc_line("1990", f"{temperature(s, m):+05d}", "1", station=f"{s:011d}", when=f"{m:02d}150600")
              for s in range(12) for m in range(1, 13)]
    values.append(ncdc_line("1990", "-9999", "1", station=f"{0:011d}", when="01160600"))  # valid, but no air temperature
    lines = spark.createDataFrame(weather_rows(values), WEATHER_SCHEMA)
    got = {int(r.station): r for r in models.station_climate_clusters(lines, k=3).collect()}
    assert len(got) == 12 and got[0].n_obs == 12 and got[0].annual_mean == 300
    assert {frozenset(s for s in got if got[s].cluster == c) for c in range(3)} == {frozenset(range(c, 12, 3)) for c in range(3)}


def test_gap_fill_beats_the_station_mean_on_hidden_readings(spark, sf01):
    lines = read_table(spark, sf01, "weather_lines")
    hidden = F.pmod(F.xxhash64("file_path", "byte_offset"), F.lit(5)) == 0
    seen = weather.ingest_observations(lines).filter("valid").filter(F.col("temperature").between(*models.PLAUSIBLE))
    truth = seen.filter(hidden).groupBy("station", "observed_at").agg(F.avg("temperature").alias("truth"))
    means = seen.filter(~hidden).groupBy("station").agg(F.avg("temperature").alias("station_mean"))
    # The hidden readings are written as missing, so the whole path from raw lines is tried.
    gaps = lines.withColumn("value", F.when(
        hidden & (F.length("value") > 92), F.overlay("value", F.lit("+9999"), F.lit(88), F.lit(5))).otherwise(F.col("value")))
    filled = models.temperature_gap_fill(gaps)
    assert filled.filter(F.col("filled_temperature").isNull()).count() == 0
    err = filled.join(truth, ["station", "observed_at"]).join(means, "station").agg(
        F.avg(F.abs(F.col("estimate") - F.col("truth"))).alias("model"),
        F.avg(F.abs(F.col("station_mean") - F.col("truth"))).alias("mean"), F.count("*").alias("n")).first()
    assert err.n > 100 and err.model < 0.9 * err["mean"]
