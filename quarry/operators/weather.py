"""Weather operators over raw fixed-width observation lines.

Two views of the raw feed are used throughout:

* **readings** (:func:`parse_readings`) - one row per delivered line, repeats
  included, with ``year``, ``temperature``, ``quality`` and the raw line.
  The classic yearly jobs work on these.
* **observations** (:func:`ingest_observations`) - one row per distinct line
  (``file_path``, ``byte_offset``) that parses fully, with station and
  observation time.  Station and time analytics work on these, so a line
  delivered twice counts once.  Every station analytic accepts either raw
  lines or the year-partitioned table written by the ingest job; on the
  latter it reads only the columns it needs and skips parsing and
  de-duplication altogether ("ingest once, analyse many times").

Aggregates whose answer cannot change with repeated rows (maxima, minima,
distinct counts) skip the de-duplication shuffle and read the lines directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import ncdc
from quarry.operators import geo, relational
from quarry.session import checkpoint_root

READING_COLUMNS = ["file_path", "byte_offset", "year", "temperature", "quality", "raw"]


# --------------------------------------------------------------------------
# Parsing and validation
# --------------------------------------------------------------------------


def _fields(lines: DataFrame, value_col: str = "value", with_time: bool = False) -> DataFrame:
    """Guards and raw fields of each line, each computed once.

    The regular-expression guards are referenced by several output columns;
    projecting them here first keeps Catalyst from inlining (and so
    re-evaluating) them in every column that uses them.
    """
    v = F.col(value_col)
    cols = [
        F.col(c) for c in lines.columns
    ] + [
        ncdc.well_formed(v).alias("_wf"),
        ncdc.temperature_text(v).try_cast("int").alias("_t"),
    ]
    if with_time:
        cols += [ncdc.has_station(v).alias("_st"), ncdc.observed_at(v).alias("_ts")]
    return lines.select(*cols)


def parse_readings(lines: DataFrame, value_col: str = "value", layout: str = "ncdc") -> DataFrame:
    """Typed year, temperature and quality of every line; malformed lines are 'bad'.

    One row per input row.  ``raw`` is the line unchanged.  Columns of
    ``lines`` named ``file_path`` and ``byte_offset`` are carried when present.
    ``layout="short"`` reads the compact test layout instead: year in
    characters 1-4 and a signed three-digit temperature in 5-8, no quality
    code (NULL quality when the line is well formed).
    """
    v = F.col(value_col)
    carry = [c for c in ("file_path", "byte_offset") if c in lines.columns]
    if layout == "short":
        ok = (F.substring(v, 1, 4).rlike(r"^[0-9]{4}$") & F.substring(v, 5, 4).rlike(r"^[-+0-9][0-9]{3}$"))
        ok = F.coalesce(ok, F.lit(False))
        return lines.select(
            *carry,
            F.when(ok, F.substring(v, 1, 4).try_cast("int")).alias("year"),
            F.when(ok, F.substring(v, 5, 4).try_cast("int")).alias("temperature"),
            F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(ncdc.BAD)).alias("quality"),
            v.alias("raw"),
        )
    wf = F.col("_wf")
    return _fields(lines.select(*carry, v.alias("_v")), "_v").select(
        *carry,
        F.when(wf, ncdc.year_text("_v").try_cast("int")).alias("year"),
        F.when(wf, F.col("_t")).alias("temperature"),
        F.when(wf, ncdc.quality_text("_v")).otherwise(F.lit(ncdc.BAD)).alias("quality"),
        F.col("_v").alias("raw"),
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings whose temperature is present and whose quality code is accepted."""
    return readings.filter(ncdc.is_valid("temperature", "quality"))


def suspect_readings(readings: DataFrame, threshold: int = ncdc.SUSPECT_THRESHOLD) -> DataFrame:
    """Valid readings strictly above ``threshold``; a report only, rows stay elsewhere."""
    return valid_readings(readings).filter(F.col("temperature") > F.lit(threshold))


def suspect_reading_count(readings: DataFrame, threshold: int = ncdc.SUSPECT_THRESHOLD) -> DataFrame:
    """One row, ``n``: the number of suspect readings (0 when there are none)."""
    hit = ncdc.is_valid("temperature", "quality") & (F.col("temperature") > F.lit(threshold))
    return readings.agg(F.count_if(hit).cast("bigint").alias("n"))


def quality_code_counts(readings: DataFrame) -> DataFrame:
    """Rows per parsed quality code, rejected codes and 'bad' lines included."""
    return readings.groupBy("quality").agg(F.count(F.lit(1)).alias("n"))


def export_readings(readings: DataFrame) -> DataFrame:
    """Every reading, valid or not, as text ``year, temperature, quality``."""
    def txt(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return readings.select(
        F.concat_ws(", ", txt("year"), txt("temperature"), txt("quality")).alias("line")
    )


def max_temperature_by_year(readings: DataFrame) -> DataFrame:
    """Highest valid temperature per year (partial maxima before the shuffle)."""
    return (
        valid_readings(readings)
        .groupBy("year")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def yearly_quality_summary(readings: DataFrame, threshold: int = ncdc.SUSPECT_THRESHOLD) -> DataFrame:
    """Per (year, quality): line count, largest valid temperature and suspect count.

    A small table (years times codes) from which the yearly maxima, the
    quality-code counts and the suspect count all follow without rescanning.
    """
    valid = ncdc.is_valid("temperature", "quality")
    return readings.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(valid, F.col("temperature"))).alias("max_valid"),
        F.count_if(valid & (F.col("temperature") > F.lit(threshold))).alias("n_suspect"),
    )


def key_by_temperature(readings: DataFrame) -> DataFrame:
    """Valid lines keyed by temperature: ``key`` int, ``value`` the untouched line.

    Map-only: no shuffle, no reordering.
    """
    return valid_readings(readings).select(
        F.col("temperature").alias("key"), F.col("raw").alias("value")
    )


# --------------------------------------------------------------------------
# Top readings per year
# --------------------------------------------------------------------------


def top_temperatures_by_year(readings: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` largest valid temperatures of each year; equal values each take a place."""
    top = relational.top_n_per_group(
        valid_readings(readings).select("year", "temperature"),
        ["year"], [F.desc("temperature")], k,
    )
    return top.select("year", "temperature")


def top_temperatures_with_labels(readings: DataFrame, labels: DataFrame, k: int = 2) -> DataFrame:
    """Top ``k`` valid readings per year by temperature, then quality code, with labels.

    The window keeps ``k`` rows per year before the (left) lookup, so the
    dictionary join touches only the winners.
    """
    top = relational.top_n_per_group(
        valid_readings(readings).select("year", "temperature", "quality"),
        ["year"], [F.desc("temperature"), F.asc("quality")], k,
    )
    joined = relational.lookup_join(top, labels, ["quality"], how="left")
    return joined.select("year", "temperature", "quality", "quality_label")


def readings_with_quality_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Every reading with the label of its exact quality code, NULL when absent."""
    return relational.lookup_join(readings, labels, ["quality"], how="left").select(
        *readings.columns, "quality_label"
    )


# --------------------------------------------------------------------------
# Quality dictionary
# --------------------------------------------------------------------------


def parse_quality_dict(dict_lines: DataFrame) -> DataFrame:
    """Tab-separated ``code<TAB>label`` lines into one label per code.

    A line is used when it has at least two fields and a non-empty label;
    extra fields are ignored, nothing is trimmed, the highest ``line_no`` wins.
    """
    parts = F.split(F.col("value"), "\t", -1)
    used = dict_lines.select(
        "line_no",
        F.get(parts, 0).alias("quality"),
        F.get(parts, 1).alias("quality_label"),
    ).filter(F.col("quality_label").isNotNull() & (F.col("quality_label") != ""))
    return relational.latest_per_key(used, ["quality"], ["line_no"], ["quality_label"]).select(
        "quality", "quality_label"
    )


# --------------------------------------------------------------------------
# Line defects, ingestion and de-duplication
# --------------------------------------------------------------------------


def line_defect(value: Column | str) -> Column:
    """First failing check of a line, or 'ok'."""
    v = F.col(value) if isinstance(value, str) else value
    t = ncdc.temperature_text(v).try_cast("int")
    return (
        F.when(v == F.lit(""), F.lit("blank"))
        .when(~ncdc.long_enough(v), F.lit("short"))
        .when(~ncdc.has_year(v), F.lit("bad_year"))
        .when(~ncdc.has_temperature(v), F.lit("bad_temperature"))
        .when(~ncdc.has_station(v), F.lit("bad_station"))
        .when(ncdc.observed_at(v).isNull(), F.lit("bad_datetime"))
        .when(t == F.lit(ncdc.MISSING_TEMPERATURE), F.lit("missing"))
        .when(~ncdc.quality_text(v).isin(*ncdc.ACCEPTED_QUALITY), F.lit("rejected_quality"))
        .otherwise(F.lit("ok"))
    )


def weather_line_defects(lines: DataFrame) -> DataFrame:
    """Count of lines per first defect, every delivered row counting."""
    return lines.groupBy(line_defect("value").alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def _good_line(v: Column) -> Column:
    return ncdc.well_formed(v) & ncdc.has_station(v) & ncdc.observed_at(v).isNotNull()


def observation_rows(
    lines: DataFrame, carried: tuple[str, ...] = ("file_path", "byte_offset", "ingest_ts")
) -> DataFrame:
    """Typed observation of every delivered line that parses fully (repeats kept), with the ``carried`` columns."""
    f = _fields(lines, with_time=True)
    v = F.col("value")
    q = ncdc.quality_text(v)
    return f.filter(F.col("_wf") & F.col("_st") & F.col("_ts").isNotNull()).select(
        *carried,
        ncdc.station_text(v).alias("station"),
        F.col("_ts").alias("observed_at"),
        ncdc.year_text(v).try_cast("int").alias("year"),
        F.col("_t").alias("temperature"),
        q.alias("quality"),
        ncdc.is_valid(F.col("_t"), q).alias("valid"),
        ncdc.observed_month(v).alias("month"),
        ncdc.observed_hour(v).alias("hour"),
        ncdc.observed_date(v).alias("obs_date"),
    )


INGEST_COLUMNS = [
    "file_path", "byte_offset", "station", "observed_at", "year",
    "temperature", "quality", "valid", "ingest_ts",
]
#: Columns of observations taken from a folder of files.
FILE_COLUMNS = ["path", "line_no", "station", "observed_at", "year", "temperature", "quality", "valid"]
#: Types of the stored observations, to read them back even when no line was good.
INGEST_SCHEMA = (
    "file_path string, byte_offset long, station string, observed_at timestamp, year int, "
    "temperature int, quality string, valid boolean, ingest_ts timestamp"
)


def is_ingested(df: DataFrame) -> bool:
    """True for a table already written by the ingest job (typed, one row per line)."""
    return "station" in df.columns and "value" not in df.columns


def _typed_observations(obs: DataFrame) -> DataFrame:
    """An ingested observation table with the derived calendar columns added.

    Month, hour and date are taken from ``observed_at`` in UTC by arithmetic on
    its epoch value, so the session time zone cannot shift them.
    """
    micros = F.unix_micros("observed_at")
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    obs_date = F.date_from_unix_date(day)
    hour = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return obs.select(
        *obs.columns,
        F.month(obs_date).alias("month"),
        hour.alias("hour"),
        obs_date.alias("obs_date"),
    )


def ingest_observations(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per distinct good line (``file_path``, ``byte_offset``).

    ``lines`` is either raw weather lines or a table the ingest job wrote.
    For raw lines, copies of a line are identical in every column, so parsing
    happens before the de-duplication and the de-duplication is a plain
    ``distinct`` over the line key plus only the ``columns`` a caller needs
    (default: all): a hash aggregate whose map side already merges copies,
    with only the named columns in the exchange.  An ingested table is
    already one row per line, so it is only projected - no parse and no
    shuffle, and the Parquet scan reads just those columns.
    """
    if is_ingested(lines):
        rows = _typed_observations(lines)
        keep = columns if columns is not None else [c for c in rows.columns if c not in ("file_path", "byte_offset")]
        return rows.select("file_path", "byte_offset", *keep)
    rows = observation_rows(lines)
    keep = columns if columns is not None else [c for c in rows.columns if c not in ("file_path", "byte_offset")]
    return rows.select("file_path", "byte_offset", *keep).distinct()


def unparsable_lines(lines: DataFrame) -> DataFrame:
    """The lines that give no observation, repeats kept."""
    return lines.filter(~F.coalesce(_good_line(F.col("value")), F.lit(False)))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that fail parsing: ``file_path``, ``byte_offset``, ``ingest_ts``, ``value``."""
    return (
        unparsable_lines(lines)
        .select("file_path", "byte_offset", "ingest_ts", "value")
        .distinct()
    )


def valid_observations(lines: DataFrame, columns: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Valid observations with ``columns``, one per distinct line unless ``dedup`` is False.

    Callers computing maxima, minima or distinct counts pass ``dedup=False``:
    repeats cannot change those answers, and the shuffle is saved.
    """
    if is_ingested(lines):
        rows = _typed_observations(lines)
        cols = columns if columns is not None else [
            c for c in rows.columns if c not in ("file_path", "byte_offset", "valid")
        ]
        return rows.filter(F.col("valid")).select(*cols)
    cols = columns if columns is not None else [
        c for c in observation_rows(lines).columns if c not in ("file_path", "byte_offset", "valid")
    ]
    if not dedup:
        return observation_rows(lines).filter(F.col("valid")).select(*cols)
    return ingest_observations(lines, ["valid", *cols]).filter(F.col("valid")).select(*cols)


def dedup_weather_lines(lines: DataFrame) -> DataFrame:
    """One row per (``file_path``, ``byte_offset``) with its copy count.

    Copies are identical in every column, so grouping on all four columns
    gives one group per line; that keeps the aggregate a hash aggregate with
    counts merged in each task before the shuffle.
    """
    return lines.groupBy("file_path", "byte_offset", "ingest_ts", "value").agg(
        F.count(F.lit(1)).alias("n_copies")
    )


# --------------------------------------------------------------------------
# Station and time analytics over observations
# --------------------------------------------------------------------------


def station_year_max_temperature(lines: DataFrame) -> DataFrame:
    return (
        valid_observations(lines, ["station", "year", "temperature"], dedup=False)
        .groupBy("station", "year")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def station_year_temperature_stats(lines: DataFrame) -> DataFrame:
    return (
        valid_observations(lines, ["station", "year", "temperature"])
        .groupBy("station", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            (F.sum("temperature") / F.count(F.lit(1))).cast("double").alias("mean_temperature"),
        )
    )


def monthly_mean_temperature(lines: DataFrame) -> DataFrame:
    return (
        valid_observations(lines, ["station", "year", "month", "temperature"])
        .groupBy("station", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.sum("temperature") / F.count(F.lit(1))).cast("double").alias("mean_temperature"),
        )
    )


def daily_temperature_range(lines: DataFrame) -> DataFrame:
    return (
        valid_observations(lines, ["station", "obs_date", "temperature"], dedup=False)
        .groupBy("station", "obs_date")
        .agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
        .withColumn("temperature_range", F.col("max_temperature") - F.col("min_temperature"))
    )


def heat_waves(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates on which a station was unusually hot for the month.

    A day is hot if at least 90% of the station's daily maxima in that calendar
    month, all years together, are lower.  A date without valid readings ends a run.
    """
    month = Window.partitionBy("station", F.month("obs_date"))
    lower = F.rank().over(month.orderBy("max_temperature")) - 1
    days = daily_temperature_range(lines).select("station", "obs_date", "max_temperature")
    hot = days.withColumn("hot", 10 * lower >= 9 * F.count(F.lit(1)).over(month)).filter("hot")
    # Within a run, dates and their positions grow alike.
    position = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    return hot.withColumn("run", F.date_sub("obs_date", position)).groupBy("station", "run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("max_temperature").alias("peak_temperature"),
    ).filter(F.col("n_days") >= min_days).drop("run")


def daily_weather_summary(lines: DataFrame) -> DataFrame:
    """Each station's day from all measured elements, every raw line counting once.

    A day keeps its row, with NULL for the elements that have no usable value.
    Days are UTC dates; units are those of the lines.
    """
    v = F.col("value")
    good = lines.filter(_good_line(v)).select(
        "file_path", "byte_offset", ncdc.station_text(v).alias("station"), ncdc.observed_date(v).alias("obs_date"),
        *[ncdc.element(v, name).alias(name) for name in ncdc.ELEMENTS],
    )
    return good.distinct().groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.avg(name).alias(f"mean_{name}") for name in ("temperature", "dew_point", "pressure")],
        F.max("wind_speed").alias("max_wind_speed"),
        F.min("visibility").alias("min_visibility"),
    )


def station_highs_by_arrival(lines: DataFrame) -> DataFrame:
    """Highest valid temperature of each station among the lines that arrived at the same time."""
    return valid_observations(lines, ["station", "ingest_ts", "temperature"], dedup=False).groupBy(
        "station", "ingest_ts").agg(F.max("temperature").alias("temperature"))


def record_alerts(highs: DataFrame, records: DataFrame) -> DataFrame:
    """The highs that are above everything their station reported earlier.

    ``highs`` come from :func:`station_highs_by_arrival`; ``records`` holds the
    ``record`` of each ``station`` before them.  A station's first reading ever sets
    its record and gives no row.  The running maximum is taken over the days of a
    station and then within each day, so a busy station spreads over many tasks.
    """
    earlier_days = Window.partitionBy("station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_that_day = Window.partitionBy("station", "_day").orderBy("ingest_ts").rowsBetween(Window.unboundedPreceding, -1)
    highs = highs.withColumn("_day", ncdc.utc_date("ingest_ts"))
    days = highs.groupBy("station", "_day").agg(F.max("temperature").alias("_high")).join(records, "station", "left")
    before = days.select("station", "_day", F.greatest("record", F.max("_high").over(earlier_days)).alias("_before"))
    previous = F.greatest("_before", F.max("temperature").over(earlier_that_day))
    return highs.join(before, ["station", "_day"]).withColumn("previous_record", previous).filter(
        "temperature > previous_record").select("station", "ingest_ts", "temperature", "previous_record")


def diurnal_temperature_profile(lines: DataFrame) -> DataFrame:
    return (
        valid_observations(lines, ["station", "hour", "temperature"])
        .groupBy("station", "hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.sum("temperature") / F.count(F.lit(1))).cast("double").alias("mean_temperature"),
        )
    )


def yearly_record_station(lines: DataFrame) -> DataFrame:
    """Record temperature per year, how many stations hold it, and the smallest such id.

    Works on the small station-year maxima table, never on raw rows per year.
    """
    sy = station_year_max_temperature(lines)
    w = Window.partitionBy("year")
    return (
        sy.withColumn("year_max", F.max("max_temperature").over(w))
        .filter(F.col("max_temperature") == F.col("year_max"))
        .groupBy("year")
        .agg(
            F.max("max_temperature").alias("max_temperature"),
            F.count(F.lit(1)).alias("n_stations"),
            F.min("station").alias("station"),
        )
    )


def top_hottest_stations_by_year(lines: DataFrame, k: int = 10) -> DataFrame:
    sy = station_year_max_temperature(lines)
    ranked = relational.rank_within(sy, ["year"], [F.desc("max_temperature")], k)
    return ranked.select("year", "station", "max_temperature", "rank")


def station_completeness(lines: DataFrame) -> DataFrame:
    obs = ingest_observations(lines, ["station", "year", "temperature", "quality", "valid"])
    missing = F.col("temperature") == F.lit(ncdc.MISSING_TEMPERATURE)
    return (
        obs.groupBy("station", "year")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("valid")).alias("n_valid"),
            F.count_if(missing).alias("n_missing"),
            F.count_if(~missing & ~F.col("quality").isin(*ncdc.ACCEPTED_QUALITY)).alias("n_rejected"),
        )
        .withColumn("valid_share", (F.col("n_valid") / F.col("n_lines")).cast("double"))
    )


def quality_counts_by_station_year(lines: DataFrame) -> DataFrame:
    return (
        ingest_observations(lines, ["station", "year", "quality"])
        .groupBy("station", "year", "quality")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_stations_by_year(lines: DataFrame) -> DataFrame:
    """Exact distinct stations per year: distinct (year, station) pairs, then a count."""
    return (
        valid_observations(lines, ["year", "station"], dedup=False)
        .distinct()
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_stations"))
    )


def median_temperature_by_year(lines: DataFrame) -> DataFrame:
    """Exact median per year from a (year, temperature) frequency table.

    Temperatures take at most 20,000 distinct values (tenths of a degree from
    -999.9 to +999.9), so the frequency table of even the busiest year is
    small and its running counts need no further split; a hot year never
    sends its raw rows through one task.
    """
    return relational.exact_median(
        valid_observations(lines, ["year", "temperature"]), ["year"], "temperature", "n", "median_temperature",
        buckets=1,
    )


def temperature_histogram_by_year(lines: DataFrame) -> DataFrame:
    bucket = (F.floor(F.col("temperature") / F.lit(100)) * F.lit(100)).cast("int")
    return (
        valid_observations(lines, ["year", "temperature"])
        .groupBy("year", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rolling_7day_station_max(lines: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing maximum per station and day with readings.

    Daily maxima first (one row per station and day), then a range window over
    day numbers, so a hot station contributes days, not raw rows.
    """
    daily = (
        valid_observations(lines, ["station", "obs_date", "temperature"], dedup=False)
        .groupBy("station", "obs_date")
        .agg(F.max("temperature").alias("day_max"))
        .withColumn("day_no", F.unix_date("obs_date"))
    )
    w = Window.partitionBy("station").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select("station", "obs_date", F.max("day_max").over(w).alias("max_7day"))


def yearly_temperature_anomaly(lines: DataFrame) -> DataFrame:
    per_year = (
        valid_observations(lines, ["station", "year", "temperature"])
        .groupBy("station", "year")
        .agg(F.sum("temperature").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("station")
    return per_year.select(
        "station",
        "year",
        (F.col("s") / F.col("c")).cast("double").alias("mean_temperature"),
        (F.sum("s").over(w) / F.sum("c").over(w)).cast("double").alias("station_mean"),
    ).withColumn("anomaly", F.col("mean_temperature") - F.col("station_mean"))


def station_temperature_trend(lines: DataFrame, min_years: int = 3, pivot_year: int = 2000) -> DataFrame:
    """Least-squares slope of yearly mean temperature on year, per station.

    Sums of x, y, x*y and x*x over centred years give slope and the fitted
    value at ``pivot_year``; stations with fewer than ``min_years`` points are
    left out.
    """
    points = (
        valid_observations(lines, ["station", "year", "temperature"])
        .groupBy("station", "year")
        .agg((F.sum("temperature") / F.count(F.lit(1))).cast("double").alias("y"))
        .withColumn("x", (F.col("year") - F.lit(pivot_year)).cast("double"))
    )
    sums = points.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    ).filter(F.col("n_years") >= min_years)
    n = F.col("n_years")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") ** 2)
    return sums.select(
        "station",
        "n_years",
        slope.alias("slope"),
        (F.col("sy") / n + slope * (F.lit(0.0) - F.col("sx") / n)).alias("intercept"),
    )


def latest_observation_per_station_time(lines: DataFrame) -> DataFrame:
    """Revision resolution: the last-arrived version of each station and time."""
    obs = ingest_observations(lines, ["station", "observed_at", "ingest_ts", "temperature", "quality", "valid"])
    order = F.struct("ingest_ts", "file_path", "byte_offset")
    win = F.max_by(F.struct("temperature", "quality", "valid", "file_path", "byte_offset"), order)
    return (
        obs.groupBy("station", "observed_at")
        .agg(win.alias("w"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            "station", "observed_at",
            "w.temperature", "w.quality", "w.valid", "w.file_path", "w.byte_offset",
            "n_versions",
        )
    )


def station_reporting_gaps(lines: DataFrame, min_gap_days: int = 1) -> DataFrame:
    """Runs of calendar days without a valid reading between two reporting days, per station.

    One row per gap of at least ``min_gap_days`` missing days: ``station``,
    ``gap_start`` and ``gap_end`` (first and last silent day) and ``gap_days``.
    Works on distinct reporting days, so a hot station contributes days, not
    raw rows, to its window.
    """
    days = valid_observations(lines, ["station", "obs_date"], dedup=False).distinct()
    w = Window.partitionBy("station").orderBy("obs_date")
    prev = F.lag("obs_date").over(w)
    return (
        days.select("station", prev.alias("_prev"), F.col("obs_date").alias("_next"))
        .withColumn("gap_days", F.datediff("_next", "_prev") - 1)
        .filter(F.col("gap_days") >= min_gap_days)
        .select(
            "station",
            F.date_add("_prev", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            "gap_days",
        )
    )


def suspect_readings_by_station(lines: DataFrame, threshold: int = ncdc.SUSPECT_THRESHOLD) -> DataFrame:
    """Per station and year: valid readings, suspect ones above ``threshold`` and their maximum.

    Only station-years with at least one suspect reading appear; a station
    whose share of suspect readings grows points at a drifting sensor.
    """
    t = F.col("temperature")
    return (
        valid_observations(lines, ["station", "year", "temperature"])
        .groupBy("station", "year")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(t > F.lit(threshold)).alias("n_suspect"),
            F.max(F.when(t > F.lit(threshold), t)).alias("max_suspect"),
        )
        .filter(F.col("n_suspect") > 0)
    )


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def late_arrivals_by_year(lines: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Per observation year: lines, lines later than ``max_delay_days``, largest lag in hours."""
    obs = ingest_observations(lines, ["year", "observed_at", "ingest_ts"])
    lag = F.unix_micros("ingest_ts") - F.unix_micros("observed_at")
    return (
        obs.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(lag > F.lit(max_delay_days * _MICROS_PER_DAY)).alias("n_late"),
            F.max(lag).alias("max_lag"),
        )
        .select(
            "year", "n_lines", "n_late",
            ((F.col("max_lag") - F.pmod("max_lag", F.lit(_MICROS_PER_HOUR)))
             / F.lit(_MICROS_PER_HOUR)).cast("bigint").alias("max_lag_hours"),
        )
    )


def compaction_rows(lines: DataFrame) -> DataFrame:
    """Every delivered line with its year folder (``file_path`` up to the last '/')."""
    folder = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
    return lines.select(folder.alias("folder"), "file_path", "byte_offset", F.col("value").alias("line"))


def _coordinate(start: int, length: int) -> Column:
    text = F.substring("value", start, length)
    return F.when(text.rlike(rf"\A[+-][0-9]{{{length - 1}}}\z"), text.try_cast("int"))


def _placed_lines(lines: DataFrame, *also: Column) -> DataFrame:
    """Good lines with station, time, position in thousandths of a degree, and the columns of ``also``."""
    return lines.filter(F.coalesce(_good_line(F.col("value")), F.lit(False))).select(
        "file_path", "byte_offset", ncdc.station_text("value").alias("station"), ncdc.observed_at("value").alias("observed_at"),
        _coordinate(29, 6).alias("lat"), _coordinate(35, 7).alias("lon"), *also,
    )


def _latest_position(*also: str) -> Column:
    """The latest readable position of a station; ties go to the larger file path, then the larger offset."""
    placed = F.col("lat").between(-90_000, 90_000) & F.col("lon").between(-180_000, 180_000)
    return F.max(F.when(placed, F.struct("observed_at", "file_path", "byte_offset", "lat", "lon", *also)))


def station_catalogue(lines: DataFrame) -> DataFrame:
    """Position, elevation and period of record of each station, from the distinct good lines.

    Position (degrees) and elevation (metres) come from the latest line with a
    readable position; ties go to the larger file path, then the larger offset.
    """
    good = _placed_lines(lines, _coordinate(47, 5).alias("height")).distinct()
    return good.groupBy("station").agg(
        _latest_position("height").alias("at"), F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"), F.count(F.lit(1)).alias("n_lines"),
    ).select(
        "station", (F.col("at.lat") / 1000).alias("latitude"), (F.col("at.lon") / 1000).alias("longitude"),
        F.when(F.col("at.height") != 9999, F.col("at.height")).alias("elevation"),
        "first_observed", "last_observed", "n_lines",
    )


def station_positions(lines: DataFrame) -> DataFrame:
    """``station``, ``latitude`` and ``longitude`` of the stations that have a position, as in the catalogue.

    Repeated lines cannot change a latest position, so there is no de-duplication.
    """
    latest = _placed_lines(lines).groupBy("station").agg(_latest_position().alias("at")).filter("at IS NOT NULL")
    return latest.select("station", (F.col("at.lat") / 1000).alias("latitude"), (F.col("at.lon") / 1000).alias("longitude"))


def station_drift_check(lines: DataFrame, radius_km: float = 1000.0) -> DataFrame:
    """Each station's yearly anomaly against the mean anomaly of the stations within ``radius_km``.

    Stations without a position, or with an anomaly in one year only, take no
    part.  A station and year without a neighbour has no row.  ``lines`` are raw
    lines, as the ingested table has no positions.
    """
    checkpoint_root(lines.sparkSession)
    yearly = yearly_temperature_anomaly(lines).select("station", "year", "anomaly")
    several = F.count(F.lit(1)).over(Window.partitionBy("station")) > 1
    yearly = yearly.withColumn("_several", several).filter("_several").join(station_positions(lines), "station")
    # One row per station and year is small next to the lines; it is stored since the plan uses it three times.
    yearly = yearly.select("station", "latitude", "longitude", "year", "anomaly").checkpoint()
    places = yearly.select("station", "latitude", "longitude").distinct()
    near = geo.neighbours(places, "station", "latitude", "longitude", radius_km)
    theirs = yearly.select(F.col("station").alias("neighbour"), "year", F.col("anomaly").alias("_theirs"))
    around = near.join(theirs, "neighbour").groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_neighbours"), F.avg("_theirs").alias("neighbour_anomaly"))
    return yearly.join(around, ["station", "year"]).select(
        "station", "year", "anomaly", "n_neighbours", "neighbour_anomaly",
        (F.col("anomaly") - F.col("neighbour_anomaly")).alias("drift"),
    )


#: Side of the grid cells of the global temperature index, in degrees.
CELL_DEGREES = 5


def global_temperature_index(lines: DataFrame) -> DataFrame:
    """Monthly mean of the stations' anomalies over a grid of cells weighted by their area.

    A station's anomaly is its monthly mean less the mean of that calendar month
    over its years.  Stations without a position, and calendar months that a
    station has in one year only, take no part.  A cell holds its southern and
    western edges; the north pole lies in the cells south of it, and the 180th
    meridian in those east of it.  ``lines`` are raw lines, as the ingested table
    has no positions.
    """
    same_month = Window.partitionBy("station", "month")
    monthly = monthly_mean_temperature(lines).select(
        "station", "year", "month", F.count(F.lit(1)).over(same_month).alias("_years"),
        (F.col("mean_temperature") - F.avg("mean_temperature").over(same_month)).alias("_anomaly"),
    ).filter("_years > 1")
    south = F.least(F.floor(F.col("latitude") / CELL_DEGREES) * CELL_DEGREES, F.lit(90 - CELL_DEGREES))
    west = F.floor(F.when(F.col("longitude") < 180, F.col("longitude")).otherwise(-180) / CELL_DEGREES) * CELL_DEGREES
    places = station_positions(lines).select("station", south.alias("_south"), west.alias("_west"))
    cells = monthly.join(places, "station").groupBy("year", "month", "_south", "_west").agg(
        F.count(F.lit(1)).alias("_stations"), F.avg("_anomaly").alias("_anomaly"))
    area = F.cos(F.radians(F.col("_south") + CELL_DEGREES / 2))
    return cells.groupBy("year", "month").agg(
        F.sum("_stations").alias("n_stations"), F.count(F.lit(1)).alias("n_cells"),
        (F.sum(area * F.col("_anomaly")) / F.sum(area)).alias("anomaly"))


def archived_observations(file_lines: DataFrame) -> DataFrame:
    """One observation per station and time from the lines of archived files (``path``, ``line_no``, ``value``).

    Of several, the one in the file with the largest path wins, then the later line.
    """
    return relational.latest_per_key(
        observation_rows(file_lines, ("path", "line_no")), ["station", "observed_at"], ["path", "line_no"],
        ["temperature", "quality"]).select("station", "observed_at", "temperature", "quality")


def compare_feeds(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Each observation of either side with both values and an ``outcome``.

    Both sides have one row per ``station`` and ``observed_at``.  Outcomes are
    ``equal``, ``conflicting`` (temperature or quality differs), ``feed_only`` and
    ``archive_only``.
    """
    keys = ["station", "observed_at"]
    sides = [
        side.select(*keys, F.col("temperature").alias(f"{name}_temperature"), F.col("quality").alias(f"{name}_quality"))
        for name, side in (("feed", feed), ("archive", archive))
    ]
    same = (F.col("feed_temperature") == F.col("archive_temperature")) & (F.col("feed_quality") == F.col("archive_quality"))
    outcome = (
        F.when(F.col("archive_quality").isNull(), "feed_only").when(F.col("feed_quality").isNull(), "archive_only")
        .when(same, "equal").otherwise("conflicting")
    )
    return sides[0].join(sides[1], keys, "full").withColumn("outcome", outcome)


def reconciliation(compared: DataFrame) -> DataFrame:
    """Observations per station, year and outcome of :func:`compare_feeds`."""
    return compared.groupBy("station", F.year(ncdc.utc_date("observed_at")).alias("year")).agg(
        *[F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in ("equal", "conflicting", "feed_only", "archive_only")])
