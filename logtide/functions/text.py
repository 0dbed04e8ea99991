"""Decoding and trimming of raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes, including CR and LF.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Blanks that separate tokens on a log line: space, tab, LF, VT, FF and CR.
BLANK_CLASS = r"[ \t\n\x0B\f\r]"


def decode_utf8(value: Column) -> Column:
    """Binary to string; each invalid UTF-8 sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def trim_controls(text: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def first_token(text: Column) -> Column:
    """First run of characters other than the blanks of ``BLANK_CLASS``; null if none."""
    return F.nullif(F.regexp_extract(text, r"^[^ \t\n\x0B\f\r]+", 0), F.lit(""))
