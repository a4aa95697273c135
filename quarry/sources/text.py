"""Text file sources: lines, whole files and headerless delimited fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import codecs, fields as fx


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, decompressing by file suffix.

    Columns: ``file_path`` and ``value``.  Spark splits large plain files across
    tasks; compressed files are read one task per file.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value")
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file with its whole decompressed text: ``path``, ``content``.

    A folder is read with all its subfolders.  Files are read in full, whatever
    their size.  Zero-byte files are skipped.
    Large files belong in :func:`read_lines`, which can split them.
    """
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def _path_below(folder: Column, uri: Column) -> Column:
    """The part of a file's URI below ``folder``, a path without a file system, with escapes undone."""
    escaped = F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    # Plus signs stand for themselves in the path of a URI.
    plain = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.length(folder) + 2)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path`` (below ``folder``), ``line_no`` (from 1) and ``value`` of every line of the files in a folder.

    Lines end with LF; empty ones count, and a final LF adds none.  One task reads
    a file as a whole, since only the lines before it give a line its number.
    Files are decompressed by suffix inside the JVM.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = F.lit(system.makeQualified(place).toUri().getPath())
    return read_whole_files(spark, folder).select(
        _path_below(root, F.col("path")).alias("file_path"),
        F.posexplode(codecs.text_lines(F.make_valid_utf8("content"))).alias("line_no", "value"),
    ).withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def split_delimited(
    lines: DataFrame,
    names: list[str],
    sep: str,
    value_col: str = "value",
    keep: list[str] | None = None,
) -> DataFrame:
    """Positional fields of each line, with ``n_fields`` for guards downstream.

    Empty fields become NULL; fields past ``names`` are ignored.  Blank lines
    are kept with ``n_fields`` 1 so that callers decide what to do with them.
    """
    parts = fx.split_fields(value_col, sep)
    keep = keep if keep is not None else [c for c in lines.columns if c != value_col]
    return lines.select(
        *keep,
        F.col(value_col),
        F.size(parts).alias("n_fields"),
        *[fx.field(parts, i + 1).alias(n) for i, n in enumerate(names)],
    )


def read_delimited(
    spark: SparkSession, path: str, names: list[str], sep: str = ",", numbered: bool = False
) -> DataFrame:
    """Headerless, unquoted, positional fields from text files (all strings).

    With ``numbered``, lines come from :func:`read_numbered_lines`, with ``line_no``.
    """
    lines = read_numbered_lines(spark, path) if numbered else read_lines(spark, path)
    return split_delimited(lines, names, sep)
