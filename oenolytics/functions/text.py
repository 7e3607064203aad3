"""Text expressions: line clean-up and the single-space tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(col: str | Column = "value") -> Column:
    """The line without one trailing carriage return (left by CRLF files)."""
    c = _col(col)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def split_tokens(col: str | Column = "value") -> Column:
    """Tokens of a line split on each single space (U+0020), empty pieces kept.

    Case, tabs, punctuation and Unicode form stay as they are; a line with k
    spaces gives k + 1 tokens, and an empty line gives one empty token.
    """
    return F.split(_col(col), " ", -1)
