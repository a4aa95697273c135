"""Decoding of stored small files, codec chosen by path suffix.

Spark has no built-in expression that inflates gzip, bzip2 or zlib bytes held
in a binary column, so this is the one place that runs Python per row: an
Arrow-batched pandas UDF around the standard library codecs.  Everything
around it (splitting into lines, counting, writing) is built-in.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# Path suffix to codec name.
SUFFIX_CODECS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
PLAIN = "plain"


def codec_of(path: Column | str) -> Column:
    col = F.col(path) if isinstance(path, str) else path
    expr = F.lit(PLAIN)
    for suffix, name in SUFFIX_CODECS.items():
        expr = F.when(col.endswith(suffix), F.lit(name)).otherwise(expr)
    return expr


def _make_inflate_udf():
    """Build the decoding UDF as a closure, so it ships to Python workers by value."""

    def inflate(codec: str, data: bytes) -> bytes:
        import bz2
        import gzip
        import zlib

        if not data:
            return b""
        if codec == "gzip":
            return gzip.decompress(data)
        if codec == "bzip2":
            return bz2.decompress(data)
        if codec == "deflate":
            return zlib.decompress(data)
        return bytes(data)

    def inflate_batch(codec: pd.Series, data: pd.Series) -> pd.Series:
        return pd.Series([inflate(c, d) for c, d in zip(codec, data)], dtype=object)

    return F.pandas_udf(inflate_batch, BinaryType())


_inflate_udf = _make_inflate_udf()


def decompressed(codec: Column, content: Column) -> Column:
    """Decompressed bytes of ``content`` under ``codec`` (see :func:`codec_of`)."""
    return _inflate_udf(codec, content)


def decoded_text(raw_bytes: Column) -> Column:
    """UTF-8 text of decompressed bytes; a malformed byte sequence becomes U+FFFD.

    ``decode`` would fail the whole job on one bad byte; reading the bytes as
    a string and repairing it keeps every other line of the file.
    """
    return F.make_valid_utf8(raw_bytes.cast("string"))


def text_lines(text: Column) -> Column:
    """Array of the LF-separated lines of a text.

    A final LF adds no empty line, a text without one still yields its last
    line, empty lines inside are kept, and an empty text has no lines.
    """
    parts = F.split(text, "\n", -1)
    n = F.size(parts)
    return (
        F.when(F.length(text) == 0, F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.slice(parts, 1, n - 1))
        .otherwise(parts)
    )
