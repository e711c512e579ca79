"""Parsing of the raw text that Bronze keeps.

Bronze stores every business value as the exact text that was delivered.
These helpers turn that text into typed values without ever raising: a value
that does not parse becomes NULL, which keeps the jobs safe under ANSI mode.
All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eight digits, checked before the calendar parse so that short or long text
# never reaches the lenient parser.
_YMD = r"^[0-9]{8}\z"

# A plain decimal or exponent literal: '30', '30.000', '-1', '.5', '1e2'.
# Spark's cast would also take ' 5', '1d' or 'Infinity'; the pattern refuses them.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Empty or made only of space, tab, newline and carriage return.
_BLANK = r"^[ \t\n\r]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """`yyyyMMdd` text naming a real day as a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_YMD), F.try_to_date(c, "yyyyMMdd"))


def read_number(c: str | Column) -> Column:
    """Decimal or exponent text as a double; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def read_int(c: str | Column) -> Column:
    """A number read as in `read_number`, truncated toward zero to an int.

    '30.9' gives 30 and '1e2' gives 100; values beyond the int range are NULL.
    """
    return read_number(c).try_cast("int")


def is_blank(c: str | Column) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return _col(c).rlike(_BLANK)


def strip_ws(c: str | Column) -> Column:
    """Removes leading and trailing white space (trim leaves tabs alone)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def date_key(d: str | Column) -> Column:
    """Integer `yyyyMMdd` key of a date, NULL for NULL."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def stable_key(prefix: str, *cols: str | Column) -> Column:
    """Deterministic text surrogate key.

    Each part is written with an explicit NULL marker and a separator before
    hashing, so ('a', NULL) and (NULL, 'a') never collide.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", F.lit(prefix), *parts))
