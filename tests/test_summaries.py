"""Summaries by country, address and profile, and measures of input quality, on a small made-up log."""

from __future__ import annotations

import datetime as dt

import pytest

from logpulse.operators import geo, quality
from logpulse.plans import daily
from tests.logs import frame, line

DAY, DAY_BEFORE = dt.date(2024, 1, 5), dt.date(2024, 1, 4)
RANGE = "ip_from string, ip_to string, code string, country string"
A, B, BELOW, UNASSIGNED = "0.0.0.100", "0.0.0.101", "0.0.0.5", "0.0.1.1"


def rows(df, *columns):
    return {tuple(row) for row in (df.select(*columns) if columns else df).collect()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("site"))
    log = [(A, "10:00:00", "/id1", 200), (A, "10:05:00", "/id3", 404), (A, "10:10:00", "/id1?like=1", 200), (A, "11:00:00", "/id2", 200),
           (B, "09:00:00", "/id1", 200), (BELOW, "12:00:00", "/feed", 200), (UNASSIGNED, "12:00:00", "/", 200)]
    lines = frame(spark, [("2024-01-05", line(ip, f"2024-01-05 {time}", url, status)) for ip, time, url, status in log])
    lines.withColumnRenamed("day", "log_day").write.parquet(f"{path}/access_lines.parquet")
    spark.createDataFrame([("100", "199", "XA", "X"), ("200", "999", "-", "-")], RANGE).write.parquet(f"{path}/ip_ranges.parquet")
    return path


def test_figures_by_country(spark, folder):
    assert rows(daily.country_daily_summary(spark, folder)) == {(DAY, "X", 2, 4, 1, 2, 0.5), (DAY, None, 1, 1, 0, 1, 0.0), (DAY, "-", 1, 1, 0, 1, 0.0)}
    assert rows(daily.sessions_by_country(spark, folder)) == {(DAY, "X", 3, 600, 200.0), (DAY, None, 1, 0, 0.0), (DAY, "-", 1, 0, 0.0)}
    assert rows(daily.new_users_by_country(spark, folder)) == {(DAY, "X", 2), (DAY, None, 1), (DAY, "-", 1)}
    assert rows(daily.unresolved_ips_daily(spark, folder)) == {(DAY, "below_ranges", 1, 1), (DAY, "unassigned", 1, 1)}


def test_figures_by_address_and_profile(spark, folder):
    found = rows(daily.user_daily_activity(spark, folder), "ip", "hits", "likes", "profile_views", "distinct_profiles", "sessions", "session_seconds", "country")
    assert found == {(A, 3, 1, 2, 2, 2, 600, "X"), (B, 1, 0, 1, 1, 1, 0, "X"), (BELOW, 1, 0, 0, 0, 1, 0, None), (UNASSIGNED, 1, 0, 0, 0, 1, 0, "-")}
    found = rows(daily.profile_activity_daily(spark, folder), "profile", "views", "viewers", "likes", "likers", "peak_hour")
    assert found == {("id1", 2, 2, 1, 1, 9), ("id2", 1, 1, 0, 0, 11)}


def test_input_quality(spark):
    good, late = line(A, "2024-01-05 10:00:00", "/id1"), line(A, "2024-01-04 23:59:00", "/id1", 404)
    lines = frame(spark, [("2024-01-05", text) for text in [good, good, good, late, "", "two words", good.replace("/Jan/", "/Foo/")]])
    assert rows(quality.duplicate_lines(lines)) == {(DAY, 7, 5, 1, 2)}
    assert rows(quality.misfiled_lines(lines)) == {(DAY, DAY_BEFORE, 1, 0, True)}
    found = rows(quality.parse_quality(lines), "lines", "blank", "strict_valid", "token_valid", "bad_time", "whole_line_valid", "repeated")
    assert found == {(7, 1, 4, 5, 1, 5, 2)}


def test_range_file_quality(spark):
    raw = [("100", "199", "XA", "X")] * 2 + [("x", "5", "QA", "Q"), ("150", "120", "YA", " Y"), ("300", "399", "ZA", "Z")]
    issues = ["unreadable", "repeated", "inverted", "gap", "overlap", "untidy_name"]
    assert rows(geo.ip_range_quality(spark.createDataFrame(raw, RANGE))) == {(issue, 1) for issue in issues}
