"""Incremental tables kept current as new files arrive.

The file stream's checkpoint records which input files were processed; each
batch is merged into the stored table by key.  Re-running a batch or
restarting after a stop therefore gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import payroll, relational, weather
from quarry.streaming import runner, tables


def merge_yearly_max(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch's yearly maxima: per year, the larger of stored and new."""
    new = weather.max_temperature_by_year(weather.parse_readings(batch))
    if base is None:
        return new
    return base.unionByName(new).groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))


def latest_employees(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the employee row that is last in (file, line) order."""
    values = [c for c in payroll.CURRENT_COLUMNS if c not in ("emp_id", "file_path", "line_no")]
    return relational.latest_per_key(rows, keys, ["file_path", "line_no"], values)


def employee_batch_quarantine(batch: DataFrame) -> DataFrame:
    """Lines of a batch that cannot enter the table: short, bad salary, or no ``emp_id``."""
    no_id = payroll.accepted_employee_lines(batch).filter(F.col("emp_id").isNull()).select(
        "file_path", "line_no", "value", F.lit("no_emp_id").alias("reason")
    )
    return payroll.employee_quarantine(batch).unionByName(no_id)


def run_employee_upsert(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, n_buckets: int = tables.BUCKETS) -> None:
    """Merge arriving employee files into the current table, quarantining rejected lines.

    The stream's checkpoint records the processed files; each batch writes its
    quarantine rows and the buckets of the table that it touches under one
    version, so a replayed batch rewrites the same two outputs.
    """
    first = tables.first_version(stream.sparkSession, table, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.write_snapshot(employee_batch_quarantine(batch), quarantine, first + batch_id)
        changes = payroll.current_employees(payroll.accepted_employee_lines(batch))
        tables.write_buckets(changes, table, "emp_id", latest_employees, first + batch_id, n_buckets)

    runner.run_batches(stream, sink, checkpoint, available_now)


ALERT_SCHEMA = "station string, ingest_ts timestamp, temperature int, previous_record int"


def run_record_alerts(stream: DataFrame, alerts: str, records: str, checkpoint: str, available_now: bool = True) -> None:
    """Append an alert for each reading that breaks its station's record high.

    Lines must arrive in the order of ``ingest_ts``, those of one time in one batch.
    Each batch writes its alerts and the new records under one version, from
    the records of earlier versions, so a restart neither loses nor repeats an
    alert.  :func:`tables.read_all` reads them.
    """
    first = tables.first_version(stream.sparkSession, records, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        known = tables.read_base(batch.sparkSession, records, version)
        if known is None:
            known = batch.sparkSession.createDataFrame([], "station string, record int")
        highs = weather.station_highs_by_arrival(batch).persist()
        try:
            tables.write_snapshot(weather.record_alerts(highs, known), alerts, version)
            reached = known.unionByName(highs.select("station", F.col("temperature").alias("record")))
            tables.write_snapshot(reached.groupBy("station").agg(F.max("record").alias("record")), records, version)
        finally:
            highs.unpersist()

    runner.run_batches(stream, sink, checkpoint, available_now)
