"""Semicolon-delimited text files with a header row, as spreadsheets export them.

Values that contain the separator, quotes or line breaks are quoted (quotes
doubled inside), leading and trailing spaces are kept, an empty string is
written as ``""`` and NULL as nothing, so every value, including the
difference between NULL and '', survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write every column as text to ``path`` (a new folder of part files)."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    as_text.write.options(sep=sep, **_OPTIONS).csv(path)


# A quoted empty field is read as this marker and turned back into '', so
# that it is not mistaken for the unquoted empty field that stands for NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited files with a header; every column is a string."""
    raw = (
        spark.read.options(sep=sep, multiLine="true", inferSchema="false", mode="FAILFAST", **_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )


def round_trip(spark: SparkSession, df: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Write ``df`` delimited, read it back by header names, and check the row count."""
    write_delimited(df, path, sep)
    back = read_delimited(spark, path, sep)
    expected = df.count()
    got = back.count()
    if got != expected:
        raise ValueError(f"delimited files at {path} hold {got} rows, the source {expected}")
    return back.select(*df.columns)
