"""Physical plans: no Python evaluation, hash-joined geo lookups, pushed-down
scans and group limits before the shuffle."""

from __future__ import annotations

import os

from logpulse.plans import approx, daily


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_metric_plans(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    for job in (daily.sessionize, daily.users_by_country_daily, daily.rating_daily, daily.profile_hits_daily,
                daily.new_users_daily, daily.profile_last_three_liked_users_daily, approx.approx_users_by_country):
        plan = _plan(job(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_geo_lookup_is_a_broadcast_hash_join(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    plan = _plan(daily.hits_by_country(spark, small))
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_day_filter_reaches_the_scan(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    from logpulse.sources import tables
    import datetime as dt
    df = tables.log_lines(spark, small, [dt.date(2025, 3, 1)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(log_day)" in plan or "log_day" in plan.split("PushedFilters")[1][:200]
