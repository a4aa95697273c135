"""Result tables for streaming and incremental jobs, kept as Parquet snapshots.

Each micro-batch writes one complete snapshot of the result under
``<path>/v=<version>``; Spark's ``_SUCCESS`` marker commits it.  The current
table is the committed snapshot with the highest version.  A stream's batches
take the versions after those it found when it first started, so a stream with
a new checkpoint continues an existing table.  Replaying a batch
after a failure rewrites the same snapshot from the same base, so a restart
neither loses nor double-counts anything, and readers never see a half
written table.  Earlier snapshots stay in place as the table's history.

A keyed table can be cut into buckets by a hash of its key (:func:`write_buckets`).
A version then holds only the buckets that its batch touched, and a small layout
beside it says which version holds each of the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="
#: Buckets of a new keyed table; choose more for a table whose buckets would outgrow a task.
BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of the committed snapshots under ``path``, ascending."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            ok = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(ok):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def first_version(spark: SparkSession, path: str, checkpoint: str) -> int:
    """The version of batch 0 of the stream that ``checkpoint`` belongs to, the same after every restart."""
    place = f"{checkpoint.rstrip('/')}/first_version"
    fs, marker, _ = _fs(spark, f"{place}/_SUCCESS")
    if fs.exists(marker):
        return int(spark.read.text(place).first().value)
    first = max(committed_versions(spark, path), default=-1) + 1
    spark.range(1).select(F.lit(str(first)).alias("value")).write.mode("overwrite").text(place)
    return first


def snapshot_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def _layout_path(path: str, version: int) -> str:
    return snapshot_path(f"{path.rstrip('/')}/layout", version)


def _layout(spark: SparkSession, path: str, version: int) -> tuple[int, dict[int, int]] | None:
    """Number of buckets and the version that holds each, at most one per bucket; None for a whole snapshot."""
    fs, hpath, _ = _fs(spark, f"{_layout_path(path, version)}/_SUCCESS")
    if not fs.exists(hpath):
        return None
    rows = spark.read.schema("bucket int, version long, n_buckets int").parquet(_layout_path(path, version)).collect()
    return rows[0].n_buckets, {r.bucket: r.version for r in rows if r.bucket is not None}


def _read_buckets(spark: SparkSession, path: str, places: dict[int, int]) -> DataFrame | None:
    folders = [f"{snapshot_path(path, v)}/bucket={b}" for b, v in sorted(places.items())]
    return spark.read.parquet(*folders) if folders else None


def _read_version(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    layout = _layout(spark, path, version)
    return spark.read.parquet(snapshot_path(path, version)) if layout is None else _read_buckets(spark, path, layout[1])


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed table, or None (or an empty frame of ``schema``) if there are no rows to type it by."""
    versions = committed_versions(spark, path)
    stored = _read_version(spark, path, versions[-1]) if versions else None
    return spark.createDataFrame([], schema) if stored is None and schema else stored


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all committed versions of an append-only table."""
    folders = [snapshot_path(path, v) for v in committed_versions(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_base(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The latest committed table of a version below ``before``."""
    versions = [v for v in committed_versions(spark, path) if v < before]
    return _read_version(spark, path, versions[-1]) if versions else None


def write_buckets(
    changes: DataFrame, path: str, key: str, merge: Callable[[DataFrame, list[str]], DataFrame], version: int,
    n_buckets: int = BUCKETS,
) -> None:
    """Merge changed rows into a keyed table, reading and writing only the buckets that hold their keys.

    ``merge(rows, keys)`` makes one row per key of stored and changed rows.  The
    number of buckets is settled by the first batch.  The layout is written
    first and counts only once the version's own ``_SUCCESS`` marker is there.
    """
    spark = changes.sparkSession
    earlier = [v for v in committed_versions(spark, path) if v < version]
    layout = _layout(spark, path, earlier[-1]) if earlier else (n_buckets, {})
    if layout is None:
        raise ValueError(f"{path!r} holds whole snapshots, not buckets")
    n_buckets, places = layout
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")).persist()
    try:
        touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
        stored = _read_buckets(spark, path, {b: places[b] for b in touched if b in places})
        rows = changes
        if stored is not None:
            rows = changes.unionByName(
                stored.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")))
        held = places | {b: version for b in touched}
        # An empty table still records its number of buckets.
        entries = [(b, v, n_buckets) for b, v in held.items()] or [(None, None, n_buckets)]
        spark.createDataFrame(entries, "bucket int, version long, n_buckets int").coalesce(1).write.mode(
            "overwrite").parquet(_layout_path(path, version))
        # The merge groups within buckets, so this one shuffle serves it and gives each bucket one file.
        merge(rows.repartition("bucket"), ["bucket", key]).write.mode("overwrite").partitionBy("bucket").parquet(
            snapshot_path(path, version))
    finally:
        changes.unpersist()


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(path, version))


def complete_output_sink(path: str, first: int = 0) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each complete-mode result as a snapshot."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, path, first + batch_id)

    return sink


def merging_sink(
    path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], first: int = 0
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging each batch into the stored table.

    ``merge(base, batch)`` returns the new full table; ``base`` is the snapshot
    of the previous batch (None for the first), never this batch's own output,
    so replays are idempotent.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = read_base(spark, path, first + batch_id)
        write_snapshot(merge(base, batch), path, first + batch_id)

    return sink
