"""Headerless delimited lines split by position, with no quoting.

Quotes mean nothing, fields are not trimmed and extra fields are ignored:
``split`` on a literal separator does exactly that, whereas the CSV reader
would honour quotes and judge malformed rows by the columns selected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money amount: optional sign, digits, and at most two decimals.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(18,2)"


def split_fields(value: Column | str, sep: str) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, _literal(sep), -1)


def field(fields: Column, position: int) -> Column:
    """1-based field, NULL when absent or empty."""
    v = F.get(fields, position - 1)
    return F.when(v != F.lit(""), v)


def raw_field(fields: Column, position: int) -> Column:
    """1-based field as written (empty string kept), NULL when absent."""
    return F.get(fields, position - 1)


def is_amount(text: Column) -> Column:
    return F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))


def amount(text: Column) -> Column:
    """Money amount as an exact decimal, NULL when empty or not a number."""
    return F.when(is_amount(text), text.try_cast(AMOUNT_TYPE))


def _literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
