"""Jobs that run together read the log once, and what they store stays in few files."""

from __future__ import annotations

import os
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from logpulse.operators import filters, sessions
from logpulse.plans import daily
from logpulse.sources import parse, tables
from tests.compare import spark_rows


def _rows(df):
    return sorted(spark_rows(df, df.columns), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_gives_the_requests_of_both_grammars(spark, data_root, folder):
    lines = tables.log_lines(spark, os.path.join(data_root, folder))
    found = parse.successful_requests(lines)
    hits, counted = filters.successful_hits(lines), filters.counted_requests(lines)
    assert _rows(found.where("hit is not null").select("day", "hit.*")) == _rows(hits.select("day", "hour", "ip", "ts", "url", "referer"))
    assert _rows(found.where("counted is not null").select("day", "counted.*")) == _rows(counted.select("day", "ip", "ts", "request"))
    right = F.coalesce(F.to_date("ts") == F.col("day"), F.lit(False))
    assert found.where("misfiled").count() == parse.parse_log_lenient(lines).where(~right).count()


def test_visits_are_built_without_sorting_to_aggregate(spark, data_root):
    hits = filters.successful_hits(tables.log_lines(spark, os.path.join(data_root, "sf0.001")))
    assert "SortAggregate" not in sessions.sessionize(hits)._jdf.queryExecution().executedPlan().toString()


def test_each_hour_of_the_parsed_log_is_one_file(spark, data_root, fresh_store):
    daily.parse_daily_log(spark, os.path.join(data_root, "sf0.001"))
    files = Counter(path.parent for path in pathlib.Path(fresh_store).glob("*/parsed_log/day=*/hour=*/part-*"))
    assert len(files) > 24
    assert set(files.values()) == {1}
