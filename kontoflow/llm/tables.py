"""The word pattern that all operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE}]+"
WHITE_CHARS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Fold A-Z only, so that texts differing in other letters' case stay apart."""
    return F.translate(text, UPPER, UPPER.lower())
