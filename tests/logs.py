"""Builders for small made-up log lines used by the tests."""

from __future__ import annotations

import datetime as dt

MONTH = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def line(ip: str, ts: str, url: str, status: int = 200, referer: str = "-",
         agent: str = "Agent/1.0 (like Gecko)", method: str = "GET") -> str:
    """A combined-log-format line; ``ts`` is ``YYYY-MM-DD HH:MM:SS``."""
    t = dt.datetime.fromisoformat(ts)
    stamp = f"{t.day:02d}/{MONTH[t.month - 1]}/{t.year}:{t:%H:%M:%S} +0400"
    return f'{ip} - - [{stamp}] "{method} {url} HTTP/1.1" {status} 512 "{referer}" "{agent}"'


def frame(spark, rows):
    """``(day, line)`` frame from ``(file day, line)`` pairs."""
    return spark.createDataFrame([(dt.date.fromisoformat(d), l) for d, l in rows], "day date, line string")
