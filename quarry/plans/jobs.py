"""Path-to-path batch jobs.

Every job reads its inputs from paths, writes its outputs under an output
folder it replaces on a rerun, and refuses an output that overlaps an input
(overwriting a folder that is being read would destroy it).

Inputs are raw lines as delivered: a Parquet data set (``*.parquet``) with a
``value`` column and its provenance columns, or plain or compressed text files.
Jobs that tell repeated deliveries of a line apart need the table, for the byte
offset of each line; ``weather_files_ingest_job`` reads a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import logs, payroll, weather
from quarry.operators import relational
from quarry.operators import text as textops
from quarry.sources import compaction, sequence, sinks
from quarry.sources.text import read_delimited, read_lines, read_numbered_lines

# Number of files written by the word-count job.
WORD_COUNT_FILES = 2
# Number of files written by the two sort jobs.
SORT_FILES = 30
# Bytes that a task sorts for one compacted file: lines, paths and what a sort adds to each row.
COMPACTED_BYTES = 1 << 30
SORTED_ROW_BYTES = 100
# Reports with one row per year, quality code, department or city are small
# by construction (bounded by those catalogues, not by the data), so they are
# written as one sorted file: no range-sampling pass for a few hundred rows.


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines from a Parquet table of lines or from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_lines(spark, path)


def load_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path``, ``line_no`` and ``value`` from a Parquet table of lines or from text files, each read whole."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    lines = compaction.file_lines(compaction.stored_files(spark, path))
    return lines.select(F.col("path").alias("file_path"), "line_no", F.col("line").alias("value"))


def _lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    lines = load_lines(spark, path)
    if "byte_offset" not in lines.columns:
        raise ValueError(f"{path!r} has no byte offsets: pass a Parquet table of lines with a byte_offset column")
    return lines


def _out(dst: str, name: str) -> str:
    return f"{dst.rstrip('/')}/{name}"


# --------------------------------------------------------------------------
# Weather
# --------------------------------------------------------------------------


def ncdc_max_temperature_job(spark: SparkSession, src: str, dst: str, threshold: int = 1000) -> dict[str, str]:
    """Yearly maximum as ``year<TAB>max`` text, with quality counts and suspect readings.

    Outputs under ``dst``: ``yearly_max`` (years ascending), ``quality_counts``,
    ``suspect_readings`` (with raw lines) and ``suspect_count``.
    """
    sinks.guard_output(dst, src)
    readings = weather.parse_readings(load_lines(spark, src))
    outs = {k: _out(dst, k) for k in ("yearly_max", "quality_counts", "suspect_readings", "suspect_count")}
    # One pass builds a (year, quality) summary - a few hundred rows - from
    # which the yearly maxima, the quality counts and the suspect count are
    # all derived; only the suspect report needs a second, selective scan.
    summary = weather.yearly_quality_summary(readings, threshold).cache()
    try:
        yearly = summary.filter(F.col("max_valid").isNotNull()).groupBy("year").agg(
            F.max("max_valid").alias("max_temperature"))
        sinks.write_tsv(yearly, outs["yearly_max"], num_files=1, sort_by=["year"])
        counts = summary.groupBy("quality").agg(F.sum("n").alias("n"))
        sinks.write_tsv(counts, outs["quality_counts"], num_files=1, sort_by=["quality"])
        n_suspect = summary.agg(F.coalesce(F.sum("n_suspect"), F.lit(0)).cast("bigint").alias("n"))
        sinks.write_tsv(n_suspect, outs["suspect_count"], num_files=1)
    finally:
        summary.unpersist()
    sus = weather.suspect_readings(readings, threshold)
    sinks.write_tsv(sus, outs["suspect_readings"], cols=[c for c in sus.columns if c != "raw"] + ["raw"])
    return outs


def ncdc_top2_by_year_job(spark: SparkSession, src: str, dst: str, k: int = 2) -> str:
    """Top ``k`` valid temperatures per year as ``year<TAB>temperature`` text.

    Years ascend, temperatures descend within a year; files read in name
    order give that order.
    """
    sinks.guard_output(dst, src)
    top = weather.top_temperatures_by_year(weather.parse_readings(load_lines(spark, src)), k)
    sinks.write_tsv(top, dst, num_files=1, sort_by=["year", ("temperature", False)])
    return dst


def ncdc_top2_with_labels_job(spark: SparkSession, src: str, dict_src: str, dst: str, k: int = 2) -> str:
    """Top ``k`` valid readings per year with quality code and label, tab-separated."""
    sinks.guard_output(dst, src, dict_src)
    readings = weather.parse_readings(load_lines(spark, src))
    labels = weather.parse_quality_dict(spark.read.parquet(dict_src))
    top = weather.top_temperatures_with_labels(readings, labels, k)
    sinks.write_tsv(top, dst, num_files=1, sort_by=["year", ("temperature", False), "quality"])
    return dst


def export_readings_job(spark: SparkSession, src: str, dst: str, one_file: bool = False) -> str:
    """Every reading as ``year, temperature, quality`` text, no leading blank line.

    With ``one_file`` there is one file, the records of each source file together
    and in byte-offset order; without it there is a file per task.
    """
    sinks.guard_output(dst, src)
    if not one_file:
        lines = weather.export_readings(weather.parse_readings(load_lines(spark, src)))
        sinks.write_lines(lines.select(F.col("line").alias("value")), dst)
        return dst
    readings = weather.parse_readings(_lines_with_offsets(spark, src))
    ordered = readings.repartition("file_path").sortWithinPartitions("file_path", "byte_offset")
    lines = weather.export_readings(ordered).select(F.col("line").alias("value")).cache()
    try:
        # Counting sorts and stores the parts in many tasks.  The task that writes the
        # file then reads part after part, in any order, and holds none of them whole.
        lines.count()
        sinks.write_lines(lines.coalesce(1), dst)
    finally:
        lines.unpersist()
    return dst


def ncdc_secondary_sort_job(spark: SparkSession, src: str, dst: str) -> str:
    """Valid records as ``year<TAB>temperature<TAB>line`` text, all records of a year in one file.

    In each file years ascend, and the hottest record of a year comes first.
    """
    sinks.guard_output(dst, src)
    valid = weather.valid_readings(weather.parse_readings(load_lines(spark, src))).select("year", "temperature", "raw")
    ordered = relational.secondary_sort(valid, "year", [F.desc("temperature")])
    sinks.write_lines(ordered.select(sinks.tsv_line("year", "temperature", "raw").alias("value")), dst)
    return dst


def ncdc_clean_and_key_job(spark: SparkSession, src: str, dst: str) -> str:
    """Valid lines keyed by temperature, as block-gzip ``(int, text)`` SequenceFiles.

    Map-only: one output file per input split, no shuffle.
    """
    sinks.guard_output(dst, src)
    keyed = weather.key_by_temperature(weather.parse_readings(load_lines(spark, src)))
    sequence.write_sequence_file(keyed, dst, key="key", value="value", codec="gzip")
    return dst


def ncdc_hash_partitioned_sort_job(spark: SparkSession, src: str, dst: str, n: int = SORT_FILES) -> str:
    """Keyed records into ``n`` block-gzip files by key hash, each ascending by key."""
    sinks.guard_output(dst, src)
    recs = sequence.read_sequence_file(spark, src)
    sequence.write_sequence_file(relational.partitioned_sort(recs, "key", n), dst, codec="gzip")
    return dst


def ncdc_total_order_sort_job(spark: SparkSession, src: str, dst: str, n: int = SORT_FILES) -> str:
    """Keyed records into at most ``n`` block-gzip files, ascending across files.

    A deterministic hash of the line breaks ties in the range partitioning,
    so a single very common temperature spreads over several files instead
    of one, and a retried task places every row exactly where it did before.
    """
    sinks.guard_output(dst, src)
    recs = sequence.read_sequence_file(spark, src)
    ordered = relational.total_order_sort(recs, "key", n, tiebreak=F.xxhash64("value"))
    sequence.write_sequence_file(ordered, dst, codec="gzip")
    return dst


def weather_lines_ingest_job(spark: SparkSession, src: str, dst: str) -> dict[str, str]:
    """Typed observations partitioned by year, plus a quarantine of unparsable lines.

    Repeated deliveries of a line are written once.  Outputs under ``dst``:
    ``observations`` (Parquet, ``year=`` folders) and ``quarantine``.
    """
    sinks.guard_output(dst, src)
    lines = _lines_with_offsets(spark, src)
    outs = {"observations": _out(dst, "observations"), "quarantine": _out(dst, "quarantine")}
    obs = weather.ingest_observations(lines, weather.INGEST_COLUMNS[2:]).select(*weather.INGEST_COLUMNS)
    # Written straight from the de-duplication's shuffle partitions: every task
    # writes its share of each year, so a year is as wide as the cluster
    # rather than one task per year.
    obs.write.mode("overwrite").partitionBy("year").parquet(outs["observations"])
    weather.quarantined_lines(lines).write.mode("overwrite").parquet(outs["quarantine"])
    return outs


def weather_files_ingest_job(spark: SparkSession, src: str, dst: str) -> dict[str, str]:
    """Typed observations from a folder of weather files, compressed or not, plus a quarantine.

    Each line has its file's path below ``src`` and its number there.  Every line
    goes to one of the outputs under ``dst``, ``observations`` and ``quarantine``;
    equal lines all stay.  No row is shuffled.
    """
    sinks.guard_output(dst, src)
    lines = read_numbered_lines(spark, src).withColumnRenamed("file_path", "path")
    outs = {"observations": _out(dst, "observations"), "quarantine": _out(dst, "quarantine")}
    observed = weather.observation_rows(lines, ("path", "line_no")).select(*weather.FILE_COLUMNS)
    observed.write.mode("overwrite").parquet(outs["observations"])
    weather.unparsable_lines(lines).write.mode("overwrite").parquet(outs["quarantine"])
    return outs


def daily_weather_summary_job(spark: SparkSession, src: str, dst: str) -> str:
    """One Parquet row per station and day: temperature, dew point, pressure, wind and visibility."""
    sinks.guard_output(dst, src)
    weather.daily_weather_summary(_lines_with_offsets(spark, src)).write.mode("overwrite").parquet(dst)
    return dst


def global_temperature_index_job(spark: SparkSession, src: str, dst: str) -> str:
    """One Parquet row per month: the area-weighted mean anomaly of the stations."""
    sinks.guard_output(dst, src)
    index = weather.global_temperature_index(_lines_with_offsets(spark, src))
    index.coalesce(1).sortWithinPartitions("year", "month").write.mode("overwrite").parquet(dst)
    return dst


def weather_feed_reconciliation_job(spark: SparkSession, src: str, files_src: str, dst: str) -> dict[str, str]:
    """Compare the weather feed with the archive of small files, observation by observation.

    Outputs under ``dst``: ``observations`` (both values and the outcome of each),
    ``conflicts`` (those that differ) and ``report`` (counts per station and year).
    The last two are read from the first, so the raw lines are read once.
    """
    sinks.guard_output(dst, src, files_src)
    outs = {name: _out(dst, name) for name in ("observations", "conflicts", "report")}
    feed = weather.latest_observation_per_station_time(_lines_with_offsets(spark, src))
    archived = compaction.file_lines(compaction.stored_files(spark, files_src)).withColumnRenamed("line", "value")
    compared = weather.compare_feeds(feed, weather.archived_observations(archived))
    compared.write.mode("overwrite").parquet(outs["observations"])
    stored = spark.read.schema(compared.schema).parquet(outs["observations"])
    stored.filter("outcome = 'conflicting'").drop("outcome").write.mode("overwrite").parquet(outs["conflicts"])
    weather.reconciliation(stored).write.mode("overwrite").parquet(outs["report"])
    return outs


def compact_weather_files_job(spark: SparkSession, src: str, dst: str, files_per_folder: int | None = None) -> str:
    """Rewrite each year folder's many small files as at most ``files_per_folder`` gzip files.

    Every output file has a task of its own, and the hash of a source file's path
    picks the file, so a source file never splits.  Lines are sorted by file and
    byte offset inside each task: every source file's lines stay contiguous and in
    order.  Output folders are ``folder=<year folder>``.  Without ``files_per_folder``
    each folder gets one file for every COMPACTED_BYTES that its lines take in a
    sort.  The folders and their sizes come from a pass of its own.
    """
    sinks.guard_output(dst, src)
    rows = weather.compaction_rows(_lines_with_offsets(spark, src))
    if files_per_folder is None:
        sorted_bytes = F.sum(F.octet_length("line") + F.octet_length("file_path") + SORTED_ROW_BYTES)
        n_files = F.ceil(sorted_bytes / COMPACTED_BYTES)
    else:
        n_files = F.lit(files_per_folder)
    folders = rows.groupBy("folder").agg(n_files.cast("int").alias("n_files"))
    # One row per folder: the files of all folders are numbered through.
    earlier = Window.orderBy("folder").rowsBetween(Window.unboundedPreceding, -1)
    folders = folders.withColumn("first_file", F.coalesce(F.sum("n_files").over(earlier), F.lit(0)).cast("int")).cache()
    try:
        total = folders.agg(F.sum("n_files")).first()[0] or 1
        file_no = F.col("first_file") + F.pmod(F.xxhash64("file_path"), "n_files").cast("int")
        laid = (
            relational.lookup_join(rows, folders, ["folder"])
            .select("folder", "file_path", "byte_offset", F.col("line").alias("value"), file_no.alias("file_no"))
            .repartitionById(total, "file_no")
            .sortWithinPartitions("folder", "file_path", "byte_offset")
            .select("value", "folder")
        )
        laid.write.mode("overwrite").option("compression", "gzip").partitionBy("folder").text(dst)
    finally:
        folders.unpersist()
    return dst


# --------------------------------------------------------------------------
# Files and text
# --------------------------------------------------------------------------


def small_files_to_text_job(spark: SparkSession, src: str, dst: str) -> str:
    """Every line of the stored small files in one plain text file."""
    sinks.guard_output(dst, src)
    compaction.compact_text_files(compaction.stored_files(spark, src), dst, num_files=1)
    return dst


def lines_to_sequence_file_job(spark: SparkSession, src: str, dst: str) -> str:
    """Every line of the stored small files in one keyless, uncompressed SequenceFile."""
    sinks.guard_output(dst, src)
    compaction.merge_to_sequence_file(compaction.stored_files(spark, src), dst, num_files=1)
    return dst


def word_count_job(spark: SparkSession, src: str, dst: str, num_files: int = WORD_COUNT_FILES) -> str:
    """``word<TAB>count`` text in ``num_files`` files, each sorted by word."""
    sinks.guard_output(dst, src)
    counts = textops.word_count(load_lines(spark, src))
    sinks.write_tsv(counts, dst, num_files=num_files, sort_by=["word"])
    return dst


def text_search_index_job(spark: SparkSession, src: str, dst: str) -> str:
    """For each word and file the numbers of the lines that hold it, each output file ascending by word."""
    sinks.guard_output(dst, src)
    index = textops.line_index(load_numbered_lines(spark, src)).sortWithinPartitions("word")
    index.write.mode("overwrite").parquet(dst)
    return dst


def log_events_ingest_job(spark: SparkSession, src: str, dst: str) -> dict[str, str]:
    """Typed log events with the lines that follow them, plus the lines that belong to no event.

    Every line goes to one of the outputs under ``dst``, ``events`` and ``unattached``.
    """
    sinks.guard_output(dst, src)
    lines = load_numbered_lines(spark, src)
    outs = {"events": _out(dst, "events"), "unattached": _out(dst, "unattached")}
    logs.log_events(lines).write.mode("overwrite").parquet(outs["events"])
    logs.lines_before_events(lines).write.mode("overwrite").parquet(outs["unattached"])
    return outs


# --------------------------------------------------------------------------
# Payroll
# --------------------------------------------------------------------------


def _payroll_inputs(spark: SparkSession, emp_src: str, dept_src: str | None):
    emp_lines = load_numbered_lines(spark, emp_src)
    accepted = payroll.accepted_employee_lines(emp_lines)
    depts = payroll.parse_departments(load_numbered_lines(spark, dept_src)) if dept_src else None
    return emp_lines, accepted, depts


def _write_payroll_quarantine(emp_lines, accepted, depts, path: str, hire_dates: bool = False) -> None:
    parts = [payroll.employee_quarantine(emp_lines)]
    if depts is not None:
        parts.append(payroll.unmatched_department_lines(accepted, depts))
    if hire_dates:
        parts.append(
            accepted.filter(F.col("hire_date").isNull()).select(
                "file_path", "line_no", "value", F.lit("bad_hire_date").alias("reason")
            )
        )
    q = parts[0]
    for p in parts[1:]:
        q = q.unionByName(p)
    q.write.mode("overwrite").parquet(path)


def dept_lines_parse_job(spark: SparkSession, dept_src: str, dst: str) -> dict[str, str]:
    """One row per department id (later line wins), plus a quarantine of short lines."""
    sinks.guard_output(dst, dept_src)
    lines = load_numbered_lines(spark, dept_src)
    outs = {"departments": _out(dst, "departments"), "quarantine": _out(dst, "quarantine")}
    payroll.parse_departments(lines).write.mode("overwrite").parquet(outs["departments"])
    payroll.department_quarantine(lines).write.mode("overwrite").parquet(outs["quarantine"])
    return outs


def employees_with_departments_job(spark: SparkSession, emp_src: str, dept_src: str, dst: str) -> dict[str, str]:
    """Accepted employee lines with department name and city, plus a quarantine.

    The quarantine holds lines that are short, carry a bad salary, or name an
    empty or unknown department.
    """
    sinks.guard_output(dst, emp_src, dept_src)
    emp_lines, accepted, depts = _payroll_inputs(spark, emp_src, dept_src)
    outs = {"employees": _out(dst, "employees"), "quarantine": _out(dst, "quarantine")}
    payroll.employees_with_departments(accepted, depts).write.mode("overwrite").parquet(outs["employees"])
    _write_payroll_quarantine(emp_lines, accepted, depts, outs["quarantine"])
    return outs


def employee_lines_ingest_job(spark: SparkSession, emp_src: str, dst: str) -> dict[str, str]:
    """Typed employee lines (Parquet) and a quarantine of short or bad-salary lines."""
    sinks.guard_output(dst, emp_src)
    emp_lines = load_numbered_lines(spark, emp_src)
    outs = {"employees": _out(dst, "employees"), "quarantine": _out(dst, "quarantine")}
    payroll.employee_lines_ingest(emp_lines).write.mode("overwrite").parquet(outs["employees"])
    payroll.employee_quarantine(emp_lines).write.mode("overwrite").parquet(outs["quarantine"])
    return outs


def _dept_label(df: DataFrame):
    return F.concat_ws(",", *[sinks.as_text(c) for c in payroll.DEPT_FIELDS])


def dept_total_salary_job(spark: SparkSession, emp_src: str, dept_src: str, dst: str) -> dict[str, str]:
    """``dept_id,dept_name,city<TAB>total`` per department, plus quarantine."""
    sinks.guard_output(dst, emp_src, dept_src)
    emp_lines, accepted, depts = _payroll_inputs(spark, emp_src, dept_src)
    rep = payroll.dept_total_salary(accepted, depts)
    outs = {"report": _out(dst, "report"), "quarantine": _out(dst, "quarantine")}
    sinks.write_tsv(rep, outs["report"], cols=[_dept_label(rep), "total_salary"], num_files=1, sort_by=["dept_id"])
    _write_payroll_quarantine(emp_lines, accepted, depts, outs["quarantine"])
    return outs


def dept_headcount_avg_salary_job(spark: SparkSession, emp_src: str, dept_src: str, dst: str) -> dict[str, str]:
    """``dept_id,dept_name,city<TAB>headcount<TAB>average`` per department, plus quarantine."""
    sinks.guard_output(dst, emp_src, dept_src)
    emp_lines, accepted, depts = _payroll_inputs(spark, emp_src, dept_src)
    rep = payroll.dept_headcount_avg_salary(accepted, depts)
    outs = {"report": _out(dst, "report"), "quarantine": _out(dst, "quarantine")}
    sinks.write_tsv(rep, outs["report"], cols=[_dept_label(rep), "headcount", "avg_salary"], num_files=1,
                    sort_by=["dept_id"])
    _write_payroll_quarantine(emp_lines, accepted, depts, outs["quarantine"])
    return outs


def dept_earliest_hire_job(spark: SparkSession, emp_src: str, dept_src: str, dst: str) -> dict[str, str]:
    """``dept_id,dept_name,city<TAB>yyyy-MM-dd`` per department, plus quarantine."""
    sinks.guard_output(dst, emp_src, dept_src)
    emp_lines, accepted, depts = _payroll_inputs(spark, emp_src, dept_src)
    rep = payroll.dept_earliest_hire(accepted, depts)
    outs = {"report": _out(dst, "report"), "quarantine": _out(dst, "quarantine")}
    sinks.write_tsv(
        rep, outs["report"],
        cols=[_dept_label(rep), F.date_format("earliest_hire", "yyyy-MM-dd")], num_files=1, sort_by=["dept_id"],
    )
    _write_payroll_quarantine(emp_lines, accepted, depts, outs["quarantine"], hire_dates=True)
    return outs


def city_total_salary_job(spark: SparkSession, emp_src: str, dept_src: str, dst: str) -> dict[str, str]:
    """``city<TAB>total`` per city, plus quarantine."""
    sinks.guard_output(dst, emp_src, dept_src)
    emp_lines, accepted, depts = _payroll_inputs(spark, emp_src, dept_src)
    rep = payroll.city_total_salary(accepted, depts)
    outs = {"report": _out(dst, "report"), "quarantine": _out(dst, "quarantine")}
    sinks.write_tsv(rep, outs["report"], num_files=1, sort_by=["city"])
    _write_payroll_quarantine(emp_lines, accepted, depts, outs["quarantine"])
    return outs


def paid_more_than_manager_job(spark: SparkSession, emp_src: str, dst: str) -> str:
    """``name<TAB>salary`` for every employee paid more than their direct manager."""
    sinks.guard_output(dst, emp_src)
    _, accepted, _ = _payroll_inputs(spark, emp_src, None)
    sinks.write_tsv(payroll.paid_more_than_manager(accepted), dst)
    return dst


def payroll_delivery_ledger_job(spark: SparkSession, first: str, later: str, dst: str) -> str:
    """One Parquet row per delivered employee file: what it changed, and headcount and payroll after it."""
    sinks.guard_output(dst, first, later)
    ledger = payroll.delivery_ledger(load_numbered_lines(spark, first), load_numbered_lines(spark, later))
    ledger.write.mode("overwrite").parquet(dst)
    return dst


def payroll_reconciliation_job(spark: SparkSession, first: str, later: str, dept_src: str, dst: str) -> str:
    """Headcount and salaries per department before and after the later deliveries, as tab-separated text.

    Takes three folders of text files: employee lines delivered first, those
    delivered later, and department lines.  Files are ordered by their paths
    below the two employee folders, so a delivery's place in time is its name.
    """
    sinks.guard_output(dst, first, later, dept_src)
    before, after = (
        payroll.accepted_employee_lines(read_delimited(spark, folder, payroll.EMPLOYEE_FIELDS, numbered=True))
        for folder in (first, later)
    )
    depts = payroll.parse_departments(read_numbered_lines(spark, dept_src))
    report = payroll.payroll_change(before, after, depts)
    sinks.write_tsv(report, dst, num_files=1, sort_by=["dept_id"])
    return dst


def read_payroll_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """The report that :func:`payroll_reconciliation_job` wrote."""
    names = [*payroll.DEPT_FIELDS, "headcount_before", "headcount_after", "salary_before", "salary_after", "salary_change"]
    types = ["string"] * 3 + ["bigint"] * 2 + ["double"] * 3
    return sinks.read_tsv(spark, path, names, types, nullable=tuple(payroll.DEPT_FIELDS))
