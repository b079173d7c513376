"""Paths, returns and shares of visitors, on small made-up logs with gaps, ties and repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logpulse.operators import filters, journeys, retention, sessions, traffic
from logpulse.sources import parse
from tests.logs import frame, line

DAY = "2024-01-05"


def at(time, url, ip="10.0.0.1", **more):
    return DAY, line(ip, f"{DAY} {time}", url, **more)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_next_profiles(spark):
    log = [at("10:00:00", "/id1"), at("10:00:00", "/id1"), at("10:01:00", "/feed"), at("10:20:00", "/id1?like=1"), at("10:40:00", "/id2"),  # kept together by other pages
           at("10:40:00", "/id10"),  # same second: by profile, id10 before id2
           at("10:50:00", "/id2"),  # no step to itself
           at("12:00:00", "/id3"),  # a new visit
           at("09:00:00", "/id1", ip="10.0.0.2"), at("09:01:00", "/id9", ip="10.0.0.2"), at("09:02:00", "/id1", ip="10.0.0.2"), at("09:03:00", "/id9", ip="10.0.0.2")]
    found = journeys.next_profiles(journeys.profile_steps(filters.successful_hits(frame(spark, log))))
    assert rows(found) == sorted([("id1", 1, "id9", 2, 2 / 3), ("id1", 2, "id10", 1, 1 / 3), ("id10", 1, "id2", 1, 1.0), ("id9", 1, "id1", 1, 1.0)], key=str)
    assert rows(journeys.next_profiles(journeys.profile_steps(filters.successful_hits(frame(spark, log))), k=1).where("profile = 'id1'")) == [("id1", 1, "id9", 2, 2 / 3)]


def test_active_users_over_gaps(spark):
    days = {"a": [1, 2, 3, 9], "b": [3], "c": [40]}
    counted = spark.createDataFrame([(ip, dt.date(2024, 1, 1) + dt.timedelta(days=d - 1)) for ip, held in days.items() for d in held + held], "ip string, day date")
    found = retention.active_users(counted).orderBy("day").collect()
    assert len(found) == 40
    for i, row in enumerate(found, 1):
        expected = [sum(any(i - length < d <= i for d in held) for held in days.values()) for length in (1, 7, 30)]
        assert [row.daily_users, row.weekly_users, row.monthly_users] == expected
        assert row.stickiness == (expected[0] / expected[2] if expected[2] else None)
    assert retention.active_users(counted.where("false")).count() == 0


def test_cohorts_of_an_address_that_is_new_twice(spark):
    day = lambda d: dt.date(2024, 1, d)
    counted = spark.createDataFrame([("a", dt.datetime(2024, 1, d, 12)) for d in (1, 2, 2, 16, 18)] + [("b", dt.datetime(2024, 1, 1, 3)), ("b", None)], "ip string, ts timestamp_ntz")
    new = spark.createDataFrame([(day(1), "a"), (day(1), "b"), (day(16), "a")], "day date, ip string")
    found = {(row.cohort, row.days_after): (row.cohort_size, row.users) for row in retention.retention_cohorts(new, counted, day(18)).collect()}
    assert len(found) == 18 + 3
    assert {key: users for key, (_, users) in found.items() if users} == {(day(1), 0): 2, (day(1), 1): 1, (day(1), 15): 1, (day(1), 17): 1, (day(16), 0): 1, (day(16), 2): 1}
    assert {size for (cohort, _), (size, _) in found.items() if cohort == day(1)} == {2}


def test_referer_conversion_and_domains(spark):
    log = [at("10:00:00", "/", referer="https://me@News.Example:80/a?b"), at("10:01:00", "/id4"), at("10:02:00", "/id4?like=1"),
           at("10:00:00", "/id4/", ip="10.0.0.2"), at("10:00:00", "/id5", ip="10.0.0.3", referer="news.example"), at("10:00:00", "/", ip="10.0.0.4", referer="ftp://:")]
    hits = filters.successful_hits(frame(spark, log))
    day = dt.date.fromisoformat(DAY)
    assert rows(sessions.referer_conversion(hits)) == sorted([(day, "https://me@News.Example:80/a?b", 1, 1, 1, 1.0), (day, "-", 1, 0, 0, 0.0), (day, "news.example", 1, 1, 0, 0.0), (day, "ftp://:", 1, 0, 0, 0.0)], key=str)
    assert rows(sessions.referer_domains(sessions.sessionize(hits))) == sorted([(day, "news.example", 1), (day, "-", 1), (day, None, 2)], key=str)


def test_hot_addresses_are_above_the_threshold(spark):
    log = [at(f"10:00:{i:02d}", "/", ip="10.0.0.1") for i in range(3)] + [at("12:00:00", "/", ip="10.0.0.1")] * 2 + [at("10:00:00", "/", ip=f"10.0.1.{i}") for i in range(15)]
    hits = filters.successful_hits(frame(spark, log))
    assert rows(traffic.hot_addresses(hits, 0.25)) == []  # exactly a quarter
    assert rows(traffic.hot_addresses(hits, "0.2499")) == [(dt.date.fromisoformat(DAY), "10.0.0.1", 5, 20, 0.25, 2)]


def test_failing_pages(spark):
    log = [at("10:00:00", "/a?x=1", status=404), at("10:00:00", "/a?x=1", status=404), at("10:00:01", "/a", status=500, ip="10.0.0.2"), at("10:00:02", "/a", ip="10.0.0.3"),
           at("10:00:00", "/b"), at("10:00:00", "/c", status=600), at("10:00:00", "/d", status=302)]
    assert rows(traffic.failing_pages(parse.parse_log_strict(frame(spark, log)))) == [(dt.date.fromisoformat(DAY), "/a", 4, 2, 1, 2, 0.75)]


def test_new_users_make_two_marks_a_day_at_most(spark):
    """An address seen on each of twenty days in a row is new once."""
    log = [(f"2024-01-{d:02d}", line("10.0.0.1", f"2024-01-{d:02d} 10:00:00", "/")) for d in range(1, 21)]
    lines = frame(spark, log)
    flags = retention.new_user_flags(filters.counted_requests(lines), lines.select("day").distinct())
    assert [row.day.day for row in flags.where("is_new").collect()] == [1] and flags.count() == 20
    assert "sequence" not in flags._jdf.queryExecution().optimizedPlan().toString()
