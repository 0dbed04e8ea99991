"""The line grammar against its backtracking form, and on lines no log should hold."""

import random
import re
import time

from logtide.operators.parse import check_lines

# The same grammar as one plain pattern: right, but slow on long lines that almost match.
PLAIN = re.compile(
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+)\s?(\S+)?\s?(\S+)?" '
    r'(\d{3}|-) (\d+|-)\s?"?([^"]*)"?\s?"?([^"]*)?"?$', re.ASCII)
START = '10.0.0.1 - u [02/Mar/2026:10:00:00 +0100] "'
PIECES = ["a", '"', '"', " ", " ", "\t", "5", "-", ' "', 'x"', " 200 5", '" 200 5', '" 304 -', '" - 7 "r" "a"', "é"]


def test_fields_equal_the_plain_pattern(spark):
    # Made-up lines, most of them broken around the request and the quotes.
    draw = random.Random(1)
    texts = sorted({(START + "".join(draw.choices(PIECES, k=draw.randrange(2, 12)))).strip() for _ in range(20_000)})
    got = check_lines(spark.createDataFrame([(t,) for t in texts], "value string"), "value").collect()
    matched = 0
    for row in got:
        plain = PLAIN.match(row.value)
        assert (row.error is None) == bool(plain), row.value
        if plain:
            matched += 1
            fields = plain.groups()
            assert [row.req_method, row.req_url, row.req_protocol, row.referrer, row.user_agent] == [
                *fields[4:7], fields[9] or "", fields[10] or ""], row.value
    assert matched > 2000


def test_long_junk_takes_no_time(spark):
    long = 1_000_000
    junk = [START + "a" * long, START + 'a"' * long, START + '" 200 5' * long, "a " * long, START + 'GET /" 200 5 ' + '" ' * long]
    frame = spark.createDataFrame([(line,) for line in [*junk, START + "GET /" + "a" * long + '" 200 5']], "value string")
    check_lines(frame.limit(0), "value").count()
    start = time.monotonic()
    errors = [r.error for r in check_lines(frame, "value").select("error").collect()]
    assert sorted(errors, key=str) == [None] + ["no_match"] * 5 and time.monotonic() - start < 20
