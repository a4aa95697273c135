"""Streaming sources over folders of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEATHER_SCHEMA = "file_path string, byte_offset bigint, ingest_ts timestamp, value string"
TEXT_SCHEMA = "file_path string, line_no bigint, value string"
EMPLOYEE_SCHEMA = "file_path string, line_no bigint, value string"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from the Parquet files at ``path``: a folder that files arrive in, or one file.

    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The file source takes a single file only through a pattern; this one matches the path alone.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def replay_in_arrival_order(
    lines: DataFrame, folder: str, schema: str, rows_per_batch: int = 2_000_000, rows_per_file: int = 100_000,
) -> DataFrame:
    """Stream of a stored table's rows in arrival order, in eight micro-batches or more.

    A batch of more than ``rows_per_file`` rows comes from several files, so that
    many tasks read it: a file of one row group is read by a single task.
    """
    n = lines.count()
    batches = max(8, n // rows_per_batch)
    files_per_batch = max(1, -(-n // (batches * rows_per_file)))
    land_in_arrival_order(lines, folder, batches * files_per_batch)
    return read_stream(lines.sparkSession, folder, schema, max_files_per_trigger=files_per_batch)


def land_in_arrival_order(lines: DataFrame, folder: str, n_files: int, order_col: str = "ingest_ts") -> None:
    """Replay a stored table as ``n_files`` Parquet files in arrival order.

    Range partitioning on ``order_col`` makes file *i* hold earlier arrivals
    than file *i + 1*.  The file source takes new files oldest first by
    modification time, so the files' times are then set in name order: a
    stream reading the folder a few files per trigger sees the table in the
    order it arrived, the same way on every run.
    """
    (lines.repartitionByRange(n_files, order_col)
     .sortWithinPartitions(order_col)
     .write.mode("overwrite").parquet(folder))
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        (st.getPath() for st in fs.listStatus(root) if st.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    base = 1_000_000_000_000
    try:
        for i, path in enumerate(parts):
            fs.setTimes(path, base + i * 1000, -1)
    except Exception:
        # Stores without settable times (some object stores) keep write order.
        return
