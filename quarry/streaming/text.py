"""Streaming word count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators import text


def word_count(stream: DataFrame) -> DataFrame:
    """Running occurrences of each token over the lines seen so far."""
    return text.word_count(stream)
