"""Log lines carried as JSON string literals (the connector's envelope)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, LF and CR.
JSON_BLANKS = " \t\n\r"

# One JSON string literal: unescaped characters other than quote, backslash and
# controls, or a valid escape. Possessive runs keep long lines cheap to check.
JSON_STRING_LITERAL = (
    r'^"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"$'
)


def unwrap_json_string(text: Column) -> Column:
    """The text a JSON string literal denotes, with escapes resolved; else null."""
    bare = F.btrim(text, F.lit(JSON_BLANKS))
    decoded = F.get(F.from_json(F.concat(F.lit("["), bare, F.lit("]")), "array<string>"), 0)
    return F.when(bare.rlike(JSON_STRING_LITERAL), decoded)


def wrap_json_string(text: Column) -> Column:
    """``text`` as one JSON string literal; null stays null."""
    as_array = F.to_json(F.array(text))
    return F.when(text.isNotNull(), as_array.substr(F.lit(2), F.length(as_array) - 2))
