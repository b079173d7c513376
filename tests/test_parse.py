"""The parsers against a plain Python reading of the same grammars."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from logpulse.sources import parse
from tests.logs import frame, line

STRICT = re.compile(r'([\d.:]+) - - \[(\S+) [^"]+\] "(\w+) ([^"]+) (HTTP/[\d.]+)" (\d+) (\d+) "([^"]+)" "([^"]+)"',
                    re.ASCII | re.S)


def _time(text):
    try:
        return dt.datetime.strptime(text, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None


def tokens(text):
    """Quoted texts, bracketed texts and runs without blanks, read from left to right."""
    out, at = [], 0
    while at < len(text):
        closing = {'"': '"', "[": "]"}.get(text[at])
        end = text.find(closing, at + 1) if closing else -1
        if end >= 0:
            out.append(text[at + 1:end])
            at = end + 1
        elif text[at] in " \t\n\r\f\v":
            at += 1
        else:
            end = next((i for i in range(at, len(text)) if text[i] in " \t\n\r\f\v"), len(text))
            out.append(text[at:end])
            at = end
    return out


def brute_lenient(pairs):
    out = []
    for day, ln in pairs:
        w = tokens(ln)
        if len(w) >= 6:
            m = re.match(r"^(.*) (.+)$", w[3], re.S)
            out.append((day, w[0], _time(m.group(1)) if m else None, w[4], w[5]))
    return sorted(out, key=str)


def brute_strict(pairs):
    out = []
    for day, ln in pairs:
        m = STRICT.match(ln)
        if m and _time(m.group(2)) and int(m.group(6)) <= 32767:
            out.append((day, m.group(1), _time(m.group(2)), m.group(4), int(m.group(6)), m.group(8), m.group(9)))
    return sorted(out, key=str)


# Made-up malformed lines, one per kind of damage the parsers must handle.
ODD_LINES = [
    "",
    "     ",
    '1.2.3.4 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200',
    '1.2.3.4 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 304 - "-" "A"',
    '1.2.3.4 - bob [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" "A"',
    '1.2.3.4 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "" "A"',
    '1.2.3.4 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" ""',
    '1.2.3.4 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" "A" 0.25',
    'fe80::1 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" "A"',
    '1.2.3.4 - - [05/Foo/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" "A"',
    '1.2.3.4 - - [30/Feb/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 200 5 "-" "A"',
    '1.2.3.4 - - [05/Jan/2024:10:00:00 +0400] "GET /id1 HTTP/1.1" 99999 5 "-" "A"',
    '\x00#garbled xxxx',
    '1.2.3.4 - - [5/Jan/2024:7:00:00 +0400] "GET /search?q=пр \U0001F600 HTTP/1.1" 200 5 "-" "A"',
    '"unclosed [bracket tokens here and more',
]


def _pairs():
    base = [("2024-01-05", line("192.0.2.7", "2024-01-05 10:00:00", "/id10042"))]
    return base + [("2024-01-05", x) for x in ODD_LINES]


def test_lenient_matches_brute_force_on_odd_lines(spark):
    pairs = _pairs()
    got = parse.parse_log_lenient(frame(spark, pairs)).select("day", "ip", "ts", "request", "status").collect()
    got = sorted(((r.day.isoformat(), r.ip, r.ts, r.request, r.status) for r in got), key=str)
    assert got == brute_lenient(pairs)


def test_strict_matches_brute_force_on_odd_lines(spark):
    pairs = _pairs()
    got = parse.parse_log_strict(frame(spark, pairs)).select(
        "day", "ip", "ts", "url", "status", "referer", "user_agent").collect()
    got = sorted(((r.day.isoformat(), r.ip, r.ts, r.url, r.status, r.referer, r.user_agent) for r in got), key=str)
    assert got == brute_strict(pairs)
    assert len(got) == 3  # the clean line, the extra trailing field, the one-digit day and hour


def test_parsers_match_brute_force_on_odd_table(spark, data_root):
    path = os.path.join(data_root, "odd", "access_lines.parquet")
    pdf = pd.read_parquet(path)
    pairs = [(d.isoformat(), ln) for d, ln in zip(pdf.log_day, pdf.line)]
    lines = spark.read.parquet(path).selectExpr("log_day as day", "line")
    got = parse.parse_log_lenient(lines).select("day", "ip", "ts", "request", "status").collect()
    got = sorted(((r.day.isoformat(), r.ip, r.ts, r.request, r.status) for r in got), key=str)
    assert got == brute_lenient(pairs)
    got = parse.parse_log_strict(lines).select("day", "ip", "ts", "url", "status", "referer", "user_agent").collect()
    got = sorted(((r.day.isoformat(), r.ip, r.ts, r.url, r.status, r.referer, r.user_agent) for r in got), key=str)
    assert got == brute_strict(pairs)


def test_timestamp_ignores_offset_and_session_zone(spark):
    # 02:30 on a day-light saving change in many zones; the wall-clock value must stay.
    pairs = [("2024-03-10", line("1.1.1.1", "2024-03-10 02:30:00", "/"))]
    r = parse.parse_log_strict(frame(spark, pairs)).collect()[0]
    assert r.ts == dt.datetime(2024, 3, 10, 2, 30) and r.hour == 2


@pytest.mark.parametrize("text,ok", [("30/Feb/2024:10:00:00", False), ("29/Feb/2024:10:00:00", True),
                                     ("05/jan/2024:10:00:60", False), ("05/jan/2024:24:00:00", False),
                                     ("5/Jan/2024:1:2:3", True)])
def test_log_timestamp_validity(spark, text, ok):
    from pyspark.sql import functions as F
    from logpulse.functions.columns import log_timestamp
    r = spark.createDataFrame([(text,)], "t string").select(log_timestamp(F.col("t"), with_offset=False).alias("x"))
    assert (r.collect()[0].x is not None) == ok
