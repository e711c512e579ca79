"""The landing zone: the object listing of a delivery and the bytes of its files.

`landing_files` has one row per landed object (`file_path`, `data_type` from
its folder, `landed_at`); `landing_lines` holds each object's bytes as
physical lines (`file_path`, 1-based `line_no`, `line` without its newline).
Lines stay binary until decoded, because validation must see bytes that are
not valid UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions import strip_ws
from medlake.sources.tables import read_table

# A comma outside double quotes: followed by an even number of quotes.
_QUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def is_utf8(line: str | Column = "line") -> Column:
    """True when the line's bytes are valid UTF-8."""
    c = F.col(line) if isinstance(line, str) else line
    return F.is_valid_utf8(c.cast("string"))


def text(line: str | Column = "line") -> Column:
    """The line decoded as UTF-8 (meant for lines that are valid UTF-8)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.cast("string")


def split_plain(s: Column) -> Column:
    """Splits on every comma; no quote handling."""
    return F.split(s, ",", -1)


def split_csv(s: Column) -> Column:
    """Splits on commas outside double quotes, then unquotes each field.

    A field wrapped in quotes loses them and a doubled quote inside becomes
    one. Lines without a quote take the cheap plain split; the look-ahead
    pattern is only evaluated for lines that contain one.
    """
    fields = F.when(s.contains('"'), F.split(s, _QUOTED_COMMA, -1)).otherwise(F.split(s, ",", -1))
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike(r'^".*"\z') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def header_names(s: Column, quoted: bool = False) -> Column:
    """Header names: split, each stripped of surrounding white space."""
    parts = split_csv(s) if quoted else split_plain(s)
    return F.transform(parts, lambda x: strip_ws(x))
