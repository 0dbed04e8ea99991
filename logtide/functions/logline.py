"""The access-log line grammar, evaluated with a single regex pass per line, in linear time.

``ACCESS_LOG_PATTERN`` is the accepted line: Common Log Format, optionally followed
by a quoted referrer and user agent. The whole trimmed line must match.

The request has up to three words, and its closing quote is the last character of the third,
second or first word after the opening one, whichever lets the rest of the line match,
tried in that order. So the pattern names the three cases, and every other part takes all it
can and gives nothing back. No line, however long or odd, is split in many ways.

Spark has no "all capture groups" function, and one ``regexp_extract`` per field
would run the pattern ten times. Instead ``regexp_replace`` rewrites a matching
line into its fields joined by separators no field can contain, so the expensive
match runs once and the fields come out with cheap splits:

* referrer and agent exclude the double quote, so they go first, each ended by a quote;
* the fields without whitespace are joined by LF;
* date and offset hold exactly one whitespace character and go last, taken whole by a split limit.

A leading U+0001 marks a match: a trimmed line cannot start with it, and
``regexp_replace`` returns a non-matching line unchanged. Groups that take no part in the match
come out empty, which is the required value for referrer and agent, and is mapped
to null for URL and protocol (those are never empty when they are there).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted access-log line (Java regex, ASCII classes): host, ident, user, [date offset],
# "method url protocol", status, size, then an optional referrer and agent.
ACCESS_LOG_PATTERN = (
    r'^(\S++) (\S++) (\S++) \[([\w:/]++\s[+\-]\d{4})\] '
    r'"(?:(\S++)\s(\S*+)\s(\S*)|(\S++)\s(\S*)|(\S+))" '
    r'(\d{3}|-) (\d++|-)\s?+"?+([^"]*+)"?+\s?+"?+([^"]*+)"?+\z'
)

MATCH_MARK = "\u0001"
_PACKED_GROUPS = MATCH_MARK + '$13"$14"$1\n$2\n$3\n$5$8$10\n$6$9\n$7\n$11\n$12\n$4'

# Date and offset of group 4, strict: day, English month abbreviation in any case.
CLF_DATE_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"


def pack_groups(line: Column) -> Column:
    """One regex pass: the packed groups of a matching line, else the line itself."""
    return F.regexp_replace(line, ACCESS_LOG_PATTERN, _PACKED_GROUPS)


def unpack_groups(packed: Column) -> Column:
    """Struct of the raw groups of a packed line; ``matched`` tells a match apart.

    Fields: matched, host, ident, user, method, url, protocol, status, size, when,
    referrer, agent (all strings, ``when`` being group 4; null without a match).
    The splits are not wrapped in conditionals, so Spark evaluates each once.
    """
    matched = packed.startswith(MATCH_MARK)
    body = F.when(matched, F.substring(packed, 2, 1 << 30))
    quoted = F.split(body, '"', 3)
    tokens = F.split(F.get(quoted, 2), "\n", 9)

    def tok(i: int) -> Column:
        return F.get(tokens, i)

    return F.struct(
        matched.alias("matched"),
        tok(0).alias("host"),
        tok(1).alias("ident"),
        tok(2).alias("user"),
        tok(3).alias("method"),
        F.nullif(tok(4), F.lit("")).alias("url"),
        F.nullif(tok(5), F.lit("")).alias("protocol"),
        tok(6).alias("status"),
        tok(7).alias("size"),
        tok(8).alias("when"),
        F.get(quoted, 0).alias("referrer"),
        F.get(quoted, 1).alias("agent"),
    )


def strict_instant(when: Column) -> Column:
    """Group 4 as an instant, or null when it is not a real date and time.

    Group 4 separates time and offset by any one whitespace character; the
    formatter wants a space, so the separator is normalised first.
    """
    normalised = F.concat(when.substr(F.lit(1), F.length(when) - 6), F.lit(" "),
                          F.substring(when, -5, 5))
    return F.try_to_timestamp(normalised, F.lit(CLF_DATE_FORMAT))


def dash_to_null_int(text: Column) -> Column:
    """Status text to int; "-" and unparsable text give null."""
    return F.when(text != "-", text.try_cast("int"))


def dash_to_null_long(text: Column) -> Column:
    """Size text to bigint; "-" and values beyond bigint give null."""
    return F.when(text != "-", text.try_cast("bigint"))
