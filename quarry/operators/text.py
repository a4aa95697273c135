"""Word counts over text lines.

Tokens are those of :mod:`quarry.functions.tokens`.  Every count is an
ordinary grouped aggregate, so partial counts are combined in each task
before the shuffle - the answer to a heavy-tailed vocabulary, where the
most frequent words would otherwise flood single reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.operators import relational
from quarry.session import checkpoint_root


def words(lines: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence (column ``word``), with ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(tokens(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each distinct token: ``word``, ``n``."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100, text_col: str = "value") -> DataFrame:
    """Words whose rank (1 + words with a strictly larger count) is at most ``k``."""
    ranked = relational.rank_within(word_count(lines, text_col), [], [F.desc("n")], k)
    return ranked.select("word", "n", F.col("rank").cast("int").alias("rank"))


def word_count_by_file(lines: DataFrame, text_col: str = "value") -> DataFrame:
    return (
        words(lines, text_col, keep=["file_path"])
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def line_index(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``line_nos``, ascending, of the lines that hold a word, per ``word`` and ``file_path``.

    Common words spread over the files that hold them, so a group is never
    larger than one file.
    """
    found = lines.select("file_path", "line_no", F.explode(F.array_distinct(tokens(text_col))).alias("word"))
    return found.groupBy("word", "file_path").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def word_document_frequency(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Distinct files containing each token: distinct (word, file) pairs, then a count."""
    return (
        words(lines, text_col, keep=["file_path"])
        .select("word", "file_path")
        .distinct()
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def case_folded_word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Word count after mapping each token to lower case, character by character.

    A capital sigma always becomes ``σ``; lower-casing whole words would write ``ς`` at their end.
    """
    return (
        words(lines, text_col)
        .groupBy(F.lower(F.translate("word", "Σ", "σ")).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_collocations(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Each pair of neighbouring words with its count ``n`` and ``lift``, how far it exceeds chance.

    Pairs lie within a line, in text order.  ``lift`` is ``n * N / (f * s)`` for N
    pairs in all, f that begin with the first word and s that end with the second.
    """
    checkpoint_root(lines.sparkSession)
    n = F.greatest(F.size("t") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("t", 1, n).alias("first_word"), F.slice("t", 2, n).alias("second_word"))
    # Stored, since three sums are taken over the counts: the texts are read once.
    pairs = lines.select(tokens(text_col).alias("t")).select(F.inline(neighbours)).groupBy(
        "first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = pairs.agg(F.sum("n")).first()[0] or 0
    begins = pairs.groupBy("first_word").agg(F.sum("n").alias("f"))
    ends = pairs.groupBy("second_word").agg(F.sum("n").alias("s"))
    chance = F.col("f").cast("double") * F.col("s")
    return pairs.join(begins, "first_word").join(ends, "second_word").select(
        "first_word", "second_word", "n", (F.col("n") * F.lit(float(total)) / chance).alias("lift"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, text_col: str = "value") -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (one row)."""
    return words(lines, text_col).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_words_approx")
    )
