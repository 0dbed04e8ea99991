"""Topic-record decoding, unwrapping and validation against a plain-Python restatement."""

import json
import os
import re
from datetime import datetime

import pytest

from logtide.operators import parse
from logtide.plans import lines

PATTERN = re.compile(
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+)\s?(\S+)?\s?(\S+)?" '
    r'(\d{3}|-) (\d+|-)\s?"?([^"]*)"?\s?"?([^"]*)?"?$', re.ASCII)
CONTROLS = "".join(chr(c) for c in range(0x21))
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _unwrap(text):
    if text is None:
        return None
    bare = text.strip(" \t\n\r")
    if not (bare.startswith('"') and bare.endswith('"')) or len(bare) < 2:
        return None
    try:
        value = json.loads(bare)
    except ValueError:
        return None
    return value if isinstance(value, str) else None


def _real_date(when):
    m = re.fullmatch(r"(\d{1,2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\s([+\-]\d{4})", when, re.ASCII)
    if not m or m.group(2).lower() not in MONTHS:
        return False
    day, mon, year, hh, mm, ss, off = m.groups()
    try:
        datetime(int(year), MONTHS.index(mon.lower()) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return False
    return int(off[1:3]) <= 18 and int(off[3:]) <= 59


def _error(line):
    trimmed = None if line is None else line.strip(CONTROLS)
    if not trimmed:
        return "empty"
    m = PATTERN.match(trimmed)
    if not m:
        return "no_match"
    return None if _real_date(m.group(4)) else "bad_timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_unwrap_and_validate(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    records = spark.read.parquet(f"{sf001}/http_log_records.parquet").collect()
    decoded = {(r.topic, r.partition, r.offset): r.line for r in lines.decode_lines(spark, sf001).collect()}
    unwrapped = {(r.topic, r.partition, r.offset): r.line for r in lines.unwrap_json_envelope(spark, sf001).collect()}
    quarantine = {(r.topic, r.partition, r.offset): (r.value, r.error)
                  for r in lines.validate_logs_quarantine(spark, sf001).collect()}
    for r in records:
        key = (r.topic, r.partition, r.offset)
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        assert decoded[key] == (None if text is None else text.strip(CONTROLS))
        line = _unwrap(text) if r.topic == "access_connect" else text
        if r.topic == "access_connect":
            assert unwrapped[key] == line
        err = _error(line)
        if err is None:
            assert key not in quarantine
        else:
            assert quarantine[key] == (line, err)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_fields_match_groups(spark, data_root, folder):
    sf001 = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{sf001}/log_file_lines.parquet").select("value").collect()
    accepted = [r.value for r in rows if _error(r.value) is None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(accepted)], "i int, value string")
    got = {r.i: r for r in parse.check_lines(df, "value").collect()}
    for i, v in enumerate(accepted):
        g = PATTERN.match(v.strip(CONTROLS)).groups()
        r = got[i]
        assert r.error is None
        assert (r.host, r.user_id, r.req_method, r.req_url, r.req_protocol) == (g[0], g[2], g[4], g[5], g[6])
        assert r.status == (None if g[7] == "-" else int(g[7]))
        assert r.bytes == (None if g[8] == "-" else int(g[8]))
        assert (r.referrer, r.user_agent) == (g[9] or "", g[10] or "")


FULL_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]


def _lenient_instant(when):
    from datetime import timedelta
    m = re.fullmatch(r"(\d{1,2})/([A-Za-z]+)/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})\s([+\-])(\d{2})(\d{2})",
                     when, re.ASCII)
    if not m:
        return None
    day, word, year, hh, mm, ss, sign, oh, om = m.groups()
    word = word.lower()
    month = MONTHS.index(word) + 1 if word in MONTHS else (
        FULL_MONTHS.index(word) + 1 if word in FULL_MONTHS else None)
    if month is None or int(year) < 1 or int(oh) > 18 or int(om) > 59:
        return None
    offset = (1 if sign == "+" else -1) * (int(oh) * 3600 + int(om) * 60)
    return (datetime(int(year), month, 1) + timedelta(days=int(day) - 1, hours=int(hh), minutes=int(mm),
                                                       seconds=int(ss) - offset))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lenient_dates_on_real_lines(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{path}/log_file_lines.parquet").select("value").collect()
    want = []
    for r in rows:
        trimmed = r.value.strip(CONTROLS)
        m = PATTERN.match(trimmed) if trimmed else None
        if m:
            instant = _lenient_instant(m.group(4))
            if instant is not None:
                want.append((m.group(1), instant))
    got = [(r.host, r.datetime) for r in lines.type_log_fields_lenient(spark, path).collect()]
    assert sorted(got) == sorted(want)
