"""Small-file handling: decoding stored files, inventory and consolidation.

Many small compressed files make poor input: one task per file and a
per-file open cost.  These operators decode each stored file once (codec by
path suffix), split it into lines with built-in expressions, and write a few
large files while keeping every source file's lines contiguous and in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import codecs
from quarry.sources.sequence import write_sequence_file
from quarry.sources.sinks import write_lines


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` (bytes as stored) of each file: a Parquet table of files, or a folder of real ones."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def first_lines(files: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` lines of the stored files, by path and then position.

    Only the first files by path are decoded, more of them when they turn out to
    hold fewer than ``n`` lines.
    """
    k = n
    while True:
        chosen = files.select("path").orderBy("path").limit(k)
        lines = file_lines(files.join(F.broadcast(chosen), "path", "left_semi")).orderBy("path", "line_no").limit(n)
        if lines.count() == n or chosen.count() < k:
            return lines
        k *= 10


def decode_files(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Add ``codec``, ``raw`` (decompressed bytes) and ``text`` per stored file."""
    codec = codecs.codec_of(path_col)
    return (
        files.withColumn("codec", codec)
        .withColumn("raw", codecs.decompressed(F.col("codec"), F.col(content_col)))
        .withColumn("text", codecs.decoded_text(F.col("raw")))
    )


def file_lines(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per line of each stored file: ``path``, ``line_no`` (1-based), ``line``."""
    decoded = decode_files(files, path_col, content_col)
    return decoded.select(
        F.col(path_col).alias("path"),
        F.posexplode(codecs.text_lines(F.col("text"))).alias("pos", "line"),
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def small_file_inventory(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Codec, stored and decompressed size, line count and final newline per file."""
    decoded = decode_files(files, path_col, content_col)
    return decoded.select(
        F.col(path_col).alias("path"),
        "codec",
        F.octet_length(content_col).cast("bigint").alias("stored_bytes"),
        F.coalesce(F.octet_length("raw"), F.lit(0)).cast("bigint").alias("content_bytes"),
        F.size(codecs.text_lines(F.col("text"))).cast("bigint").alias("line_count"),
        F.coalesce(
            (F.length("text") > 0) & F.col("text").endswith("\n"), F.lit(False)
        ).alias("ends_with_newline"),
    )


def consolidated_text(files: DataFrame, num_files: int = 1) -> DataFrame:
    """Decoded files spread over ``num_files`` partitions, one row per file.

    Decoding runs in parallel before the shuffle; each file travels as a
    single row, so its lines cannot be interleaved with another file's.
    Placement hashes the path: deterministic under task retries without the
    row sort a round-robin repartition would need.
    """
    return decode_files(files).select("path", "text").repartition(num_files, "path")


def compact_text_files(files: DataFrame, dst: str, num_files: int = 1) -> None:
    """Write every line of the stored files as plain text in ``num_files`` files.

    Each file's lines stay contiguous and in their original order; the order
    of files is open.  Empty files contribute nothing and no line is added
    between files.
    """
    lines = consolidated_text(files, num_files).select(
        F.explode(codecs.text_lines(F.col("text"))).alias("value")
    )
    write_lines(lines, dst)


def merge_to_sequence_file(files: DataFrame, dst: str, num_files: int = 1) -> None:
    """Pack every line of the stored files into keyless, uncompressed SequenceFiles."""
    lines = consolidated_text(files, num_files).select(
        F.explode(codecs.text_lines(F.col("text"))).alias("value")
    )
    write_sequence_file(lines, dst, key=None, codec=None)
