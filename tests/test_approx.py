"""Approximate distinct counts stay within 5 % of the exact values."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logpulse.plans import approx, daily


def test_estimates_within_bounds(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = {r.day: r.users for r in daily.users_daily(spark, sf).collect()}
    for r in approx.approx_users_daily(spark, sf).collect():
        assert abs(r.users - exact[r.day]) <= 0.05 * exact[r.day]
    exact_c = {(r.day, r.country): r.users for r in daily.users_by_country_daily(spark, sf).collect()}
    got_c = {(r.day, r.country): r.users for r in approx.approx_users_by_country(spark, sf).collect()}
    assert set(got_c) == set(exact_c)
    assert all(abs(got_c[k] - v) <= 0.05 * v for k, v in exact_c.items())
    exact_p = {(r.day, r.page): r.hour_counts for r in daily.profile_users_daily(spark, sf).collect()}
    for r in approx.approx_profile_users(spark, sf).collect():
        e = exact_p[(r.day, r.page)][r.hour]
        assert e > 0 and abs(r.users - e) <= 0.05 * e


def test_top_profiles_are_the_most_viewed(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = daily.profile_views(spark, sf).where(F.col("mode") == "exact")
    counts = {}
    for r in exact.groupBy("day", "profile").count().collect():
        counts.setdefault(r.day, {})[r.profile] = r["count"]
    got = {}
    for r in approx.approx_top_profiles(spark, sf).collect():
        got.setdefault(r.day, {})[r.profile] = r.views
    assert set(got) == set(counts)
    for day, top in got.items():
        c = counts[day]
        total = sum(c.values())
        tenth = sorted(c.values(), reverse=True)[:10][-1]
        assert len(top) == min(10, len(c))
        for p, v in top.items():
            assert c[p] >= tenth - 0.001 * total and abs(v - c[p]) <= 0.001 * total


def test_few_new_users_among_millions(spark):
    """Ten thousand new addresses on a day that five million known ones visit too."""
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    known = spark.range(5_000_000).select("id", F.explode(F.array(F.lit(first), F.lit(second))).alias("day"))
    new = spark.range(5_000_000, 5_010_000).select("id", F.lit(second).alias("day"))
    counted = known.union(new).select("day", F.col("day").cast("timestamp_ntz").alias("ts"), F.col("id").cast("string").alias("ip"))
    found = {r.day: r.users for r in approx.new_user_estimates(counted, daily._days_frame(spark, [first, second])).collect()}
    assert abs(found[first] - 5_000_000) <= 250_000 and abs(found[second] - 10_000) <= 1_000


def test_new_users_of_small_days_are_exact(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    exact = {r.day: r.users for r in daily.new_users_daily(spark, small).collect()}
    assert {r.day: r.users for r in approx.approx_new_users(spark, small).collect()} == exact
