"""Writers for job outputs: tab-separated text, plain text and guards."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text printed for a NULL value in text output.
NULL_TEXT = "null"


def _qualified(path: str) -> str:
    """The path with its file system, as Hadoop resolves it, so that every spelling of one place is equal."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return posixpath.normpath(path)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    default = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) if ":" not in path else None
    if default is not None:
        place = default.makeQualified(place)
    uri = place.toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{posixpath.normpath(uri.getPath())}"


def guard_output(output: str, *inputs: str) -> None:
    """Refuse an output path equal to or inside an input (or containing one).

    Overwriting a folder that the same job reads empties it before the read
    finishes, destroying the input.  A path without a file system is one of the
    session's default file system.
    """
    out = _qualified(output)
    for src in inputs:
        s = _qualified(src)
        if out == s or out.startswith(s + "/") or s.startswith(out + "/"):
            raise ValueError(f"output {output!r} overlaps input {src!r}")


def as_text(col: Column | str) -> Column:
    """A column rendered as text, NULL printed as ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def tsv_line(*cols: Column | str, sep: str = "\t") -> Column:
    """One text line of the given columns, NULLs printed as ``null``.

    Each column is coalesced first: ``concat_ws`` alone would skip NULLs and
    shift the later fields left.
    """
    return F.concat_ws(sep, *[as_text(c) for c in cols])


def write_lines(
    lines: DataFrame,
    path: str,
    num_files: int | None = None,
    sort_by: list[Column | str] | None = None,
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write a one-column (``value``) DataFrame as text, replacing earlier output.

    ``num_files`` fixes the number of files through a shuffle; ``sort_by``
    orders the whole output (range partitioning, so files read in name order
    are sorted), or each file when combined with ``num_files``.
    """
    out = lines
    if sort_by and num_files == 1:
        out = out.repartition(1).sortWithinPartitions(*sort_by)
    elif sort_by and num_files:
        out = out.repartitionByRange(num_files, *sort_by).sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    elif num_files:
        out = out.repartition(num_files)
    keep = ["value"] + (partition_by or [])
    writer = out.select(*keep).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_tsv(
    df: DataFrame,
    path: str,
    cols: list[Column | str] | None = None,
    num_files: int | None = None,
    sort_by: list[str | tuple[str, bool]] | None = None,
) -> None:
    """Headerless tab-separated text of ``cols`` (default: all columns).

    ``sort_by`` holds column names, or ``(name, ascending)`` pairs.
    """
    cols = cols if cols is not None else list(df.columns)
    keys, order = [], []
    for i, spec in enumerate(sort_by or []):
        name, ascending = (spec, True) if isinstance(spec, str) else spec
        keys.append(F.col(name).alias(f"_k{i}"))
        k = F.col(f"_k{i}")
        order.append(k.asc_nulls_first() if ascending else k.desc_nulls_last())
    lines = df.select(tsv_line(*cols).alias("value"), *keys)
    write_lines(lines, path, num_files=num_files, sort_by=order or None)


def read_tsv(
    spark, path: str, names: list[str], types: list[str] | None = None, nullable: tuple[str, ...] = (),
) -> DataFrame:
    """Read back headerless tab-separated text written by :func:`write_tsv`.

    A ``null`` field is NULL in typed columns and in the text columns named in
    ``nullable``; any other text comes back as written.  Fields are taken from the
    end of the line, so tabs stay part of the first column.
    """
    types = types or ["string"] * len(names)
    rest = "".join("\t([^\t]*)" for _ in names[1:])
    shape = rf"(?s)\A(.*){rest}\z"
    cols = []
    for i, (n, t) in enumerate(zip(names, types)):
        v = F.regexp_extract("value", shape, i + 1)
        if t != "string" or n in nullable:
            v = F.when(v != F.lit(NULL_TEXT), v)
        cols.append((v if t == "string" else v.cast(t)).alias(n))
    return spark.read.option("lineSep", "\n").text(path).select(*cols)


def overwrite_output(df: DataFrame, path: str, fmt: str = "parquet", inputs: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path`` in ``fmt``, replacing an earlier output there.

    ``fmt`` is any DataFrame writer format, or ``"sequence"`` for keyed
    SequenceFiles (columns ``key`` and ``value``), which keep the earlier output
    beside the new one.  ``inputs`` are guarded against, so a rerun never
    destroys what it reads.
    """
    guard_output(path, *inputs)
    if fmt == "sequence":
        from quarry.sources import sequence

        sequence.write_sequence_file(df, path)
        return
    df.write.mode("overwrite").format(fmt).save(path)
