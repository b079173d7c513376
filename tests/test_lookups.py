"""Lookup metrics of pages: their figures, and how much is held and moved for them."""

from __future__ import annotations

import datetime as dt
import os

from logpulse.operators import profiles

DAY = dt.date(2024, 1, 1)
HITS = "day date, hour int, ip string, ts timestamp_ntz, url string"


def hits(spark, rows):
    return spark.createDataFrame([(t.date(), t.hour, ip, t, url) for t, ip, url in rows], HITS)


def at(hour, second=0, day=1):
    return dt.datetime(2024, 1, day, hour, 0, second)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def hourly_views(spark):
    """Views, and the hits and users expected of each page and hour with one."""
    views = hits(spark, [(at(5), "a", "/x"), (at(5), "a", "/x"), (at(5), "b", "/x"), (at(22), "a", "/x"), (at(0), "a", "/y"), (at(23), "b", "/y")])
    return views, {"/x": {5: (3, 2), 22: (1, 1)}, "/y": {0: (1, 1), 23: (1, 1)}}


def test_hours_are_complete_without_a_column_for_each(spark):
    views, expected = hourly_views(spark)
    long = profiles.profile_hourly(views)
    found = {(r.page, r.hour): (r.hits, r.users) for r in long.collect()}
    assert long.count() == 48 and found == {(page, h): by_hour.get(h, (0, 0)) for page, by_hour in expected.items() for h in range(24)}
    assert plan(long).count("sum(") < 24


def test_hour_vectors_are_complete_without_a_column_for_each(spark):
    views, expected = hourly_views(spark)
    vectors = profiles.hourly_vectors_from_visits(views.groupBy("day", views.url.alias("page"), "hour", "ip").count().withColumnRenamed("count", "n"))
    assert {r.page: list(zip(r.hits, r.users)) for r in vectors.collect()} == {page: [by_hour.get(h, (0, 0)) for h in range(24)] for page, by_hour in expected.items()}
    assert plan(vectors).count("sum(") < 24


def test_latest_visitors_are_moved_once_for_all_report_days(spark):
    seen = hits(spark, [(at(1, 1), "a", "/p"), (at(1, 1), "a", "/p"), (at(1, 2), "b", "/p"), (at(1, 2), "a", "/p?q"), (at(1, 0), "c", "/p"), (at(1, 0, 3), "d", "/p")])
    days = spark.createDataFrame([(DAY + dt.timedelta(days=n),) for n in range(6)], "day date")
    found = profiles.profile_last_three_liked_users(seen, days)
    assert plan(found).count("Exchange hashpartitioning") <= 2
    assert {r.day.day: r.users for r in found.collect()} == {1: ["a", "b", "a"], 2: ["a", "b", "a"], 3: ["d", "a", "b"], 4: ["d", "a", "b"], 5: ["d", "a", "b"], 6: ["d"]}
