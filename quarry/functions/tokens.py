"""Whitespace tokens as the word-count jobs define them.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Every other character - vertical tab,
no-break space, punctuation, combining marks - belongs to a token, case is
kept and no Unicode normalisation is applied.  ``split`` on ``\\s+`` would be
wrong twice over: it also splits on vertical tab and it yields empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five separator characters: U+0020, U+0009, U+000A, U+000D, U+000C.
SEPARATORS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of a text column, in order; empty for an empty text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def tokenize(df: DataFrame, text_col: str = "value", word_col: str = "word") -> DataFrame:
    """One row per token occurrence, keeping the other columns of ``df``."""
    others = [c for c in df.columns if c != text_col]
    return df.select(*others, F.explode(tokens(text_col)).alias(word_col))
