"""Named queries over a folder of raw tables.

Every function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame.  Jobs
that write files run into a fresh folder under the session's checkpoint root
and return what they wrote, read back, so the returned rows are the job's
real output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import hierarchy, models, payroll, sketches, weather
from quarry.operators import text as textops
from quarry.plans import jobs
from quarry.session import fresh_dir
from quarry.sources import compaction, sequence, sinks
from quarry.sources.tables import read_table
from quarry.streaming import incremental, runner, sources, tables
from quarry.streaming import text as stream_text
from quarry.streaming import weather as stream_weather


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.parse_readings(_lines(spark, data_dir))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.parse_quality_dict(read_table(spark, data_dir, "quality_dict"))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll.accepted_employee_lines(read_table(spark, data_dir, "emp_lines"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll.current_employees(_accepted(spark, data_dir))


def _depts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll.parse_departments(read_table(spark, data_dir, "dept_lines"))


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "small_files")


# --------------------------------------------------------------------------
# Weather readings
# --------------------------------------------------------------------------


def parse_readings(spark, data_dir):
    return _readings(spark, data_dir).select(*weather.READING_COLUMNS)


def valid_readings(spark, data_dir):
    return weather.valid_readings(_readings(spark, data_dir)).select(*weather.READING_COLUMNS)


def suspect_readings(spark, data_dir):
    return weather.suspect_readings(_readings(spark, data_dir)).select(*weather.READING_COLUMNS)


def suspect_reading_count(spark, data_dir):
    return weather.suspect_reading_count(_readings(spark, data_dir))


def quality_code_counts(spark, data_dir):
    return weather.quality_code_counts(_readings(spark, data_dir))


def export_readings(spark, data_dir):
    out = jobs.export_readings_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "export"))
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def max_temperature_by_year(spark, data_dir):
    return weather.max_temperature_by_year(_readings(spark, data_dir))


def quality_dict_parse(spark, data_dir):
    return _labels(spark, data_dir)


def readings_with_quality_labels(spark, data_dir):
    return weather.readings_with_quality_labels(
        _readings(spark, data_dir).select(*weather.READING_COLUMNS), _labels(spark, data_dir)
    )


def top_temperatures_by_year(spark, data_dir):
    return weather.top_temperatures_by_year(_readings(spark, data_dir))


def weather_line_defects(spark, data_dir):
    return weather.weather_line_defects(_lines(spark, data_dir))


# --------------------------------------------------------------------------
# Weather jobs (written output read back)
# --------------------------------------------------------------------------


def ncdc_max_temperature_job(spark, data_dir):
    outs = jobs.ncdc_max_temperature_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "maxtemp"))
    return sinks.read_tsv(spark, outs["yearly_max"], ["year", "max_temperature"], ["int", "int"])


def ncdc_top2_by_year_job(spark, data_dir):
    out = jobs.ncdc_top2_by_year_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "top2"))
    return sinks.read_tsv(spark, out, ["year", "temperature"], ["int", "int"])


def ncdc_top2_with_labels_job(spark, data_dir):
    out = jobs.ncdc_top2_with_labels_job(
        spark, _path(data_dir, "weather_lines"), _path(data_dir, "quality_dict"), fresh_dir(spark, "top2lab")
    )
    return sinks.read_tsv(
        spark, out, ["year", "temperature", "quality", "quality_label"], ["int", "int", "string", "string"],
        nullable=("quality_label",),
    )


def export_readings_job(spark, data_dir):
    out = jobs.export_readings_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "exportone"), one_file=True)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def ncdc_secondary_sort_job(spark, data_dir):
    out = jobs.ncdc_secondary_sort_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "secondary"))
    parts = F.split("value", "\t", 3)
    return spark.read.option("lineSep", "\n").text(out).select(
        parts[0].cast("int").alias("year"), parts[1].cast("int").alias("temperature"), parts[2].alias("value"))


def ncdc_clean_and_key_job(spark, data_dir):
    out = jobs.ncdc_clean_and_key_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "clean"))
    return sequence.read_sequence_file(spark, out)


def ncdc_hash_partitioned_sort_job(spark, data_dir):
    clean = jobs.ncdc_clean_and_key_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "clean"))
    out = jobs.ncdc_hash_partitioned_sort_job(spark, clean, fresh_dir(spark, "hashsort"))
    return sequence.read_sequence_file(spark, out)


def ncdc_total_order_sort_job(spark, data_dir):
    clean = jobs.ncdc_clean_and_key_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "clean"))
    out = jobs.ncdc_total_order_sort_job(spark, clean, fresh_dir(spark, "totalsort"))
    return sequence.read_sequence_file(spark, out)


def weather_lines_ingest(spark, data_dir):
    outs = jobs.weather_lines_ingest_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "ingest"))
    return spark.read.schema(weather.INGEST_SCHEMA).parquet(outs["observations"]).select(*weather.INGEST_COLUMNS)


def daily_weather_summary_job(spark, data_dir):
    """Each station's day: mean temperature, dew point and pressure, strongest wind, worst visibility."""
    return spark.read.parquet(jobs.daily_weather_summary_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "daily")))


def global_temperature_index_job(spark, data_dir):
    """Monthly mean anomaly of the stations, each grid cell weighted by its area."""
    return spark.read.parquet(
        jobs.global_temperature_index_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "index")))


def weather_feed_reconciliation_job(spark, data_dir):
    """Observations per station and year that the feed and the archive of small files share, lack or disagree on."""
    outs = jobs.weather_feed_reconciliation_job(
        spark, _path(data_dir, "weather_lines"), _path(data_dir, "small_files"), fresh_dir(spark, "feeds"))
    return spark.read.parquet(outs["report"])


def compact_weather_files(spark, data_dir):
    out = jobs.compact_weather_files_job(spark, _path(data_dir, "weather_lines"), fresh_dir(spark, "compact"))
    if not sequence.list_part_files(spark, out):  # no lines, so no folders either
        return spark.createDataFrame([], "folder string, line string")
    back = spark.read.schema("value string, folder string").option("lineSep", "\n").text(out)
    return back.select("folder", F.col("value").alias("line"))


# --------------------------------------------------------------------------
# Observations: station and time analytics
# --------------------------------------------------------------------------


def dedup_weather_lines(spark, data_dir):
    return weather.dedup_weather_lines(_lines(spark, data_dir))


def latest_observation_per_station_time(spark, data_dir):
    return weather.latest_observation_per_station_time(_lines(spark, data_dir))


def late_arrivals_by_year(spark, data_dir):
    return weather.late_arrivals_by_year(_lines(spark, data_dir))


def station_year_max_temperature(spark, data_dir):
    return weather.station_year_max_temperature(_lines(spark, data_dir))


def station_year_temperature_stats(spark, data_dir):
    return weather.station_year_temperature_stats(_lines(spark, data_dir))


def monthly_mean_temperature(spark, data_dir):
    return weather.monthly_mean_temperature(_lines(spark, data_dir))


def daily_temperature_range(spark, data_dir):
    return weather.daily_temperature_range(_lines(spark, data_dir))


def yearly_record_station(spark, data_dir):
    return weather.yearly_record_station(_lines(spark, data_dir))


def top_hottest_stations_by_year(spark, data_dir):
    return weather.top_hottest_stations_by_year(_lines(spark, data_dir))


def station_completeness(spark, data_dir):
    return weather.station_completeness(_lines(spark, data_dir))


def distinct_stations_by_year(spark, data_dir):
    return weather.distinct_stations_by_year(_lines(spark, data_dir))


def median_temperature_by_year(spark, data_dir):
    return weather.median_temperature_by_year(_lines(spark, data_dir))


def temperature_histogram_by_year(spark, data_dir):
    return weather.temperature_histogram_by_year(_lines(spark, data_dir))


def rolling_7day_station_max(spark, data_dir):
    return weather.rolling_7day_station_max(_lines(spark, data_dir))


def yearly_temperature_anomaly(spark, data_dir):
    return weather.yearly_temperature_anomaly(_lines(spark, data_dir))


def station_temperature_trend(spark, data_dir):
    return weather.station_temperature_trend(_lines(spark, data_dir))


def quality_counts_by_station_year(spark, data_dir):
    return weather.quality_counts_by_station_year(_lines(spark, data_dir))


def heat_waves(spark, data_dir, min_days: int = 3):
    """Runs of days on which a station was unusually hot for the time of year."""
    return weather.heat_waves(_lines(spark, data_dir), min_days)


def diurnal_temperature_profile(spark, data_dir):
    return weather.diurnal_temperature_profile(_lines(spark, data_dir))


def station_reporting_gaps(spark, data_dir):
    return weather.station_reporting_gaps(_lines(spark, data_dir))


def suspect_readings_by_station(spark, data_dir):
    return weather.suspect_readings_by_station(_lines(spark, data_dir))


def station_catalogue(spark, data_dir):
    return weather.station_catalogue(_lines(spark, data_dir))


def station_drift_check(spark, data_dir, radius_km: float = 1000.0):
    """Yearly temperature anomaly of each station beside that of the stations around it."""
    return weather.station_drift_check(_lines(spark, data_dir), radius_km)


def approx_distinct_stations_by_year(spark, data_dir):
    return sketches.approx_distinct_stations_by_year(_lines(spark, data_dir))


def approx_temperature_quantiles_by_year(spark, data_dir):
    return sketches.approx_temperature_quantiles_by_year(_lines(spark, data_dir))


def heavy_hitter_stations(spark, data_dir):
    return sketches.heavy_hitter_stations(_lines(spark, data_dir))


def station_climate_clusters(spark, data_dir):
    return models.station_climate_clusters(_lines(spark, data_dir))


def temperature_gap_fill_model(spark, data_dir):
    return models.temperature_gap_fill(_lines(spark, data_dir))


# --------------------------------------------------------------------------
# Small files
# --------------------------------------------------------------------------


def small_file_inventory(spark, data_dir):
    return compaction.small_file_inventory(_files(spark, data_dir))


def preview_records(spark, data_dir, n: int = 100):
    return compaction.first_lines(_files(spark, data_dir), n)


def small_files_to_text_job(spark, data_dir):
    out = jobs.small_files_to_text_job(spark, _path(data_dir, "small_files"), fresh_dir(spark, "smalltext"))
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def lines_to_sequence_file_job(spark, data_dir):
    out = jobs.lines_to_sequence_file_job(spark, _path(data_dir, "small_files"), fresh_dir(spark, "smallseq"))
    return sequence.read_sequence_file(spark, out, keyed=False)


# --------------------------------------------------------------------------
# Text
# --------------------------------------------------------------------------


def word_count_job(spark, data_dir):
    out = jobs.word_count_job(spark, _path(data_dir, "text_lines"), fresh_dir(spark, "wordcount"))
    return sinks.read_tsv(spark, out, ["word", "n"], ["string", "bigint"])


def text_search_index_job(spark, data_dir):
    return spark.read.parquet(jobs.text_search_index_job(spark, _path(data_dir, "text_lines"), fresh_dir(spark, "index")))


def log_events_ingest_job(spark, data_dir):
    """Typed events of the log lines, each with the lines that follow it."""
    return spark.read.parquet(
        jobs.log_events_ingest_job(spark, _path(data_dir, "text_lines"), fresh_dir(spark, "logs"))["events"])


def top_words(spark, data_dir):
    return textops.top_words(_text(spark, data_dir))


def word_count_by_file(spark, data_dir):
    return textops.word_count_by_file(_text(spark, data_dir))


def word_document_frequency(spark, data_dir):
    return textops.word_document_frequency(_text(spark, data_dir))


def case_folded_word_count(spark, data_dir):
    return textops.case_folded_word_count(_text(spark, data_dir))


def word_collocations(spark, data_dir):
    """How much more often two words stand together than chance would have it."""
    return textops.word_collocations(_text(spark, data_dir))


def approx_distinct_words(spark, data_dir):
    return textops.approx_distinct_words(_text(spark, data_dir))


# --------------------------------------------------------------------------
# Payroll
# --------------------------------------------------------------------------


def dept_lines_parse(spark, data_dir):
    outs = jobs.dept_lines_parse_job(spark, _path(data_dir, "dept_lines"), fresh_dir(spark, "depts"))
    return spark.read.parquet(outs["departments"]).select(*payroll.DEPT_FIELDS)


def employee_lines_ingest(spark, data_dir):
    outs = jobs.employee_lines_ingest_job(spark, _path(data_dir, "emp_lines"), fresh_dir(spark, "empingest"))
    return spark.read.parquet(outs["employees"]).select(*payroll.INGEST_COLUMNS)


def parse_hire_dates(spark, data_dir):
    return payroll.parse_hire_dates(read_table(spark, data_dir, "emp_lines"))


def employees_with_departments(spark, data_dir):
    outs = jobs.employees_with_departments_job(
        spark, _path(data_dir, "emp_lines"), _path(data_dir, "dept_lines"), fresh_dir(spark, "empdept")
    )
    return spark.read.parquet(outs["employees"])


def _read_dept_report(spark, path: str, names: list[str], types: list[str]) -> DataFrame:
    raw = sinks.read_tsv(spark, path, ["_dept"] + names, ["string"] + types)
    parts = F.split(F.col("_dept"), ",", 3)
    return raw.select(
        F.get(parts, 0).alias("dept_id"), F.get(parts, 1).alias("dept_name"), F.get(parts, 2).alias("city"),
        *names,
    )


def dept_total_salary_job(spark, data_dir):
    outs = jobs.dept_total_salary_job(
        spark, _path(data_dir, "emp_lines"), _path(data_dir, "dept_lines"), fresh_dir(spark, "depttotal")
    )
    return _read_dept_report(spark, outs["report"], ["total_salary"], ["double"])


def dept_headcount_avg_salary_job(spark, data_dir):
    outs = jobs.dept_headcount_avg_salary_job(
        spark, _path(data_dir, "emp_lines"), _path(data_dir, "dept_lines"), fresh_dir(spark, "deptavg")
    )
    return _read_dept_report(spark, outs["report"], ["headcount", "avg_salary"], ["bigint", "double"])


def dept_earliest_hire_job(spark, data_dir):
    outs = jobs.dept_earliest_hire_job(
        spark, _path(data_dir, "emp_lines"), _path(data_dir, "dept_lines"), fresh_dir(spark, "depthire")
    )
    return _read_dept_report(spark, outs["report"], ["earliest_hire"], ["date"])


def city_total_salary_job(spark, data_dir):
    outs = jobs.city_total_salary_job(
        spark, _path(data_dir, "emp_lines"), _path(data_dir, "dept_lines"), fresh_dir(spark, "citytotal")
    )
    return sinks.read_tsv(spark, outs["report"], ["city", "total_salary"], ["string", "double"])


def paid_more_than_manager_job(spark, data_dir):
    out = jobs.paid_more_than_manager_job(spark, _path(data_dir, "emp_lines"), fresh_dir(spark, "paidmore"))
    return sinks.read_tsv(spark, out, ["name", "salary"], ["string", "double"])


def employee_upsert(spark, data_dir):
    """Current employees kept by merging arriving employee files into a stored table."""
    stream = sources.read_stream(spark, _path(data_dir, "emp_lines"), sources.EMPLOYEE_SCHEMA)
    work = fresh_dir(spark, "empupsert")
    incremental.run_employee_upsert(stream, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint")
    stored = tables.read_current(spark, f"{work}/table")
    return _current(spark, data_dir) if stored is None else stored.select(*payroll.CURRENT_COLUMNS)


def employee_history(spark, data_dir):
    later = payroll.accepted_employee_lines(read_table(spark, data_dir, "emp_changes"))
    return payroll.employee_history(_accepted(spark, data_dir), later)


def payroll_delivery_ledger_job(spark, data_dir):
    """What each employee file changed, and headcount and payroll after it."""
    return spark.read.parquet(jobs.payroll_delivery_ledger_job(
        spark, _path(data_dir, "emp_lines"), _path(data_dir, "emp_changes"), fresh_dir(spark, "ledger")))


def manager_pay_at_change(spark, data_dir):
    """Every employee version with the manager's salary in force when it arrived."""
    later = payroll.accepted_employee_lines(read_table(spark, data_dir, "emp_changes"))
    return payroll.manager_pay_at_change(_accepted(spark, data_dir), later)


def dept_total_compensation(spark, data_dir):
    return payroll.dept_total_compensation(_current(spark, data_dir), _depts(spark, data_dir))


def top_earners_by_dept(spark, data_dir):
    return payroll.top_earners_by_dept(_current(spark, data_dir), _depts(spark, data_dir))


def salary_rank_in_dept(spark, data_dir):
    return payroll.salary_rank_in_dept(_current(spark, data_dir))


def employees_unknown_department(spark, data_dir):
    return payroll.employees_unknown_department(_current(spark, data_dir), _depts(spark, data_dir))


def departments_without_employees(spark, data_dir):
    return payroll.departments_without_employees(_current(spark, data_dir), _depts(spark, data_dir))


def direct_report_counts(spark, data_dir):
    return payroll.direct_report_counts(_current(spark, data_dir))


def management_chain_depth(spark, data_dir):
    return hierarchy.management_chain_depth(_current(spark, data_dir))


def manager_subtree_salary(spark, data_dir):
    return hierarchy.manager_subtree_salary(_current(spark, data_dir))


def hires_by_year_and_dept(spark, data_dir):
    return payroll.hires_by_year_and_dept(_current(spark, data_dir))


def job_salary_stats(spark, data_dir):
    return payroll.job_salary_stats(_current(spark, data_dir))


def duplicate_employee_ids(spark, data_dir):
    return payroll.duplicate_employee_ids(_accepted(spark, data_dir))


def median_salary_by_dept(spark, data_dir):
    return payroll.median_salary_by_dept(_current(spark, data_dir))


def employee_line_defects(spark, data_dir):
    return payroll.employee_line_defects(read_table(spark, data_dir, "emp_lines"), _depts(spark, data_dir))


# --------------------------------------------------------------------------
# Streaming and incremental
# --------------------------------------------------------------------------


def _weather_stream(spark, data_dir):
    return sources.read_stream(spark, _path(data_dir, "weather_lines"), sources.WEATHER_SCHEMA)


def _stored(spark, table: str, like: DataFrame) -> DataFrame:
    """The stored result, or an empty one with the columns of ``like`` when nothing has arrived."""
    stored = tables.read_current(spark, table)
    return spark.createDataFrame([], like.schema) if stored is None else stored


def _run_complete(spark, result: DataFrame, label: str) -> DataFrame:
    work = fresh_dir(spark, label)
    runner.run_to_table(result, f"{work}/table", f"{work}/checkpoint")
    return _stored(spark, f"{work}/table", result)


def stream_yearly_max_temperature(spark, data_dir):
    return _run_complete(spark, stream_weather.yearly_max_temperature(_weather_stream(spark, data_dir)), "smax")


def stream_quality_code_counts(spark, data_dir):
    return _run_complete(spark, stream_weather.quality_code_counts(_weather_stream(spark, data_dir)), "sqc")


def stream_late_arrival_counts(spark, data_dir):
    return _run_complete(spark, stream_weather.late_arrival_counts(_weather_stream(spark, data_dir)), "slate")


def stream_word_count(spark, data_dir):
    stream = sources.read_stream(spark, _path(data_dir, "text_lines"), sources.TEXT_SCHEMA)
    return _run_complete(spark, stream_text.word_count(stream), "swc")


def stream_dedup_weather_lines(spark, data_dir):
    work = fresh_dir(spark, "sdedup")
    runner.run_append(
        stream_weather.dedup_lines(_weather_stream(spark, data_dir)), f"{work}/out", f"{work}/checkpoint"
    )
    return spark.read.schema(sources.WEATHER_SCHEMA).parquet(f"{work}/out")


def stream_record_alerts(spark, data_dir):
    """Readings that broke their station's record high when they arrived."""
    work = fresh_dir(spark, "salerts")
    incremental.run_record_alerts(_weather_stream(spark, data_dir), f"{work}/alerts", f"{work}/records", f"{work}/checkpoint")
    return tables.read_all(spark, f"{work}/alerts", incremental.ALERT_SCHEMA)


def stream_station_hourly_max(spark, data_dir, rows_per_batch: int = 2_000_000):
    """Replays the weather table in arrival order, in eight batches or more, through the event-time hourly maximum."""
    work = fresh_dir(spark, "shourly")
    stream = sources.replay_in_arrival_order(
        _lines(spark, data_dir), f"{work}/landing", sources.WEATHER_SCHEMA, rows_per_batch)
    runner.run_append(stream_weather.station_hourly_max(stream), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def yearly_max_incremental(spark, data_dir):
    work = fresh_dir(spark, "ymaxinc")
    runner.run_merging(_weather_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint",
                       incremental.merge_yearly_max)
    return _stored(spark, f"{work}/table", weather.max_temperature_by_year(weather.parse_readings(_lines(spark, data_dir))))
