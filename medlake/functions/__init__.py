"""Column expressions shared by every layer: text parsing and code decoding."""

from medlake.functions.text import (
    is_blank,
    parse_ymd,
    read_number,
    read_int,
    strip_ws,
    date_key,
    stable_key,
)
from medlake.functions.codes import (
    CHRONIC_FLAGS,
    BENEFICIARY_TRACKED,
    REQUIRED_COLUMNS,
    MIN_ROWS,
    DATA_TYPES,
    decode_gender,
    decode_race,
    count_flags,
)

__all__ = [
    "is_blank",
    "parse_ymd",
    "read_number",
    "read_int",
    "strip_ws",
    "date_key",
    "stable_key",
    "CHRONIC_FLAGS",
    "BENEFICIARY_TRACKED",
    "REQUIRED_COLUMNS",
    "MIN_ROWS",
    "DATA_TYPES",
    "decode_gender",
    "decode_race",
    "count_flags",
]
