"""Rows back to access-log lines: the four standard layouts or a custom template.

Times are written in UTC; the caller's session must use the UTC time zone.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined and common log format; the vhost ones prefix "server:".
LAYOUTS = ("elf", "clf", "elf-vhost", "clf-vhost")
# Other names accepted for the extended layout.
LAYOUT_ALIASES = {"apache": "elf", "nginx": "elf", "lighttpd": "elf", "ncsa": "elf"}

TOKEN = re.compile(r"%([A-Za-z])")
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# strftime directives and the Spark datetime patterns that print the same text.
STRFTIME_TO_SPARK = {
    "d": "dd", "b": "MMM", "B": "MMMM", "m": "MM", "Y": "yyyy", "y": "yy", "H": "HH",
    "I": "hh", "M": "mm", "S": "ss", "p": "a", "a": "EEE", "A": "EEEE", "j": "DDD",
    "f": "SSSSSS", "z": "Z", "%": "%",
}


def spark_date_pattern(strftime: str) -> str:
    """A strftime pattern as a Spark datetime pattern; other directives are rejected."""
    out, literal, i = [], [], 0

    def flush():
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'" if any(c.isalpha() for c in text) or "'" in text else text)
            literal.clear()

    while i < len(strftime):
        c = strftime[i]
        if c == "%" and i + 1 < len(strftime):
            d = strftime[i + 1]
            if d not in STRFTIME_TO_SPARK:
                raise ValueError(f"unsupported date directive %{d}")
            if d == "%":
                literal.append("%")
            else:
                flush()
                out.append(STRFTIME_TO_SPARK[d])
            i += 2
        else:
            literal.append(c)
            i += 1
    flush()
    return "".join(out)


def _dash(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("-"))


def token_columns(server: str = "web", offset: str = "+0000", date_pattern: str | None = None) -> dict:
    """Token letter to its column: the fields of an access-log row.

    ``date_pattern`` is a strftime pattern for %d (default ``%d/%b/%Y:%H:%M:%S``).
    """
    time_format = spark_date_pattern(date_pattern) if date_pattern else LOG_TIME_FORMAT
    return {
        "h": _dash(F.col("host")),
        "d": _dash(F.date_format("datetime", time_format)),
        "Z": F.lit(offset),
        "m": _dash(F.col("req_method")),
        "U": _dash(F.col("req_url")),
        "H": _dash(F.col("req_protocol")),
        "s": _dash(F.col("status")),
        "b": _dash(F.col("bytes")),
        "R": _dash(F.col("referrer")),
        "u": _dash(F.col("user_agent")),
        "v": F.lit(server),
    }


def compile_pattern(pattern: str, tokens: dict) -> Column:
    """A line template as one ``concat``; an unknown token fails here, before any data is read."""
    parts, pos = [], 0
    for m in TOKEN.finditer(pattern):
        letter = m.group(1)
        if letter not in tokens:
            raise KeyError(f"%{letter} is not one of the tokens {', '.join('%' + t for t in sorted(tokens))}")
        if m.start() > pos:
            parts.append(F.lit(pattern[pos:m.start()]))
        parts.append(tokens[letter])
        pos = m.end()
    if pos < len(pattern):
        parts.append(F.lit(pattern[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_custom_pattern(rows: DataFrame, pattern: str, server: str = "web",
                          offset: str = "+0000", tokens: dict | None = None,
                          date_pattern: str | None = None) -> DataFrame:
    """One ``line`` per row from a template of %-tokens; ``tokens`` adds or replaces tokens."""
    table = token_columns(server, offset, date_pattern)
    table.update(tokens or {})
    return rows.select(compile_pattern(pattern, table).alias("line"))


def render_log_lines(rows: DataFrame, layout: str = "elf", server: str = "web",
                     offset: str = "+0000", date_pattern: str | None = None) -> DataFrame:
    """One ``line`` per row in a standard layout.

    A missing URL or protocol is left out with its blank, so a parsed line gives
    the same fields back; missing status or size is written "-".
    """
    layout = LAYOUT_ALIASES.get(layout, layout)
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(LAYOUTS)}")
    t = token_columns(server, offset, date_pattern)
    request = F.concat_ws(" ", F.col("req_method"), F.col("req_url"), F.col("req_protocol"))
    parts = [t["h"], F.lit(" - "), _dash(F.col("user_id")), F.lit(" ["), t["d"], F.lit(" "), t["Z"],
             F.lit('] "'), request, F.lit('" '), t["s"], F.lit(" "), t["b"]]
    if layout.startswith("elf"):
        parts += [F.lit(' "'), F.coalesce(F.col("referrer"), F.lit("")), F.lit('" "'),
                  F.coalesce(F.col("user_agent"), F.lit("")), F.lit('"')]
    if layout.endswith("-vhost"):
        parts = [F.lit(server + ":")] + parts
    return rows.select(F.concat(*parts).alias("line"))
