"""Streaming weather jobs.

Each function takes a streaming DataFrame of raw lines (``file_path``,
``byte_offset``, ``ingest_ts``, ``value``) and returns the streaming result;
:func:`run_to_table` drives one to a committed result table.  The parsing
expressions are the batch ones, so a stream and a batch run agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import ncdc
from quarry.operators import weather

_MICROS_PER_DAY = 86_400_000_000


def yearly_max_temperature(stream: DataFrame) -> DataFrame:
    """Running highest valid temperature per year (repeats cannot change a maximum)."""
    return weather.max_temperature_by_year(weather.parse_readings(stream))


def quality_code_counts(stream: DataFrame) -> DataFrame:
    """Running count of lines per parsed quality code, 'bad' included."""
    return weather.quality_code_counts(weather.parse_readings(stream))


def dedup_lines(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each (``file_path``, ``byte_offset``) once, however far apart its copies arrive.

    Without ``watermark`` the key state is kept for the life of the query,
    which is what "however far apart" requires.  Copies share their
    ``ingest_ts``, so with a ``watermark`` on it the state is trimmed and a copy
    can only be dropped after its original was emitted.
    """
    if watermark:
        return stream.withWatermark("ingest_ts", watermark).dropDuplicatesWithinWatermark(
            ["file_path", "byte_offset"]
        )
    return stream.dropDuplicates(["file_path", "byte_offset"])


def late_arrival_counts(stream: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Per UTC arrival date: rows, rows with an unreadable time, rows observed too long before."""
    obs = ncdc.observed_at("value")
    lag = F.unix_micros("ingest_ts") - F.unix_micros(obs)
    return stream.groupBy(ncdc.utc_date("ingest_ts").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(obs.isNull()).alias("n_unreadable"),
        F.count_if(lag > F.lit(max_delay_days * _MICROS_PER_DAY)).alias("n_late"),
    )


def station_hourly_max(stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Hourly maximum valid temperature per station in observation time.

    Windows close once the watermark (latest observation time seen minus
    ``lateness``) passes their end, and are emitted then; rows for a window
    that an earlier micro-batch already closed are dropped.  Readings dated after
    their own arrival are left out: one wrong date would close every window.
    """
    obs = weather.observation_rows(stream).filter(F.col("valid") & (F.col("observed_at") <= F.col("ingest_ts")))
    return (
        obs.withWatermark("observed_at", lateness)
        .groupBy("station", F.window("observed_at", "1 hour").alias("w"))
        .agg(F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("n"))
        .select(
            "station",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "max_temperature",
            "n",
        )
    )
