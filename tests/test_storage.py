"""Stored results: reruns replace only their days, round trips are exact,
streams end equal to the batch jobs and count every line once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from logpulse.plans import daily
from logpulse.sources import sinks, tables
from logpulse.streaming import jobs as streams
from tests.compare import spark_rows


def _rows(df):
    return sorted(spark_rows(df, df.columns), key=str)


def test_rerun_of_a_day_replaces_only_that_day(spark, data_root, fresh_store):
    small = os.path.join(data_root, "sf0.001")
    days = tables.collect_days(tables.log_lines(spark, small))
    full = _rows(daily.total_hits_daily(spark, small))
    one = _rows(daily.total_hits_daily(spark, small, [days[3]]))
    assert len(one) == 1
    again = _rows(daily.total_hits_daily(spark, small))
    assert full == again
    stored = _rows(sinks.read_days(spark, daily._store(spark, small, "total_hits")).select("day", "hits"))
    assert stored == full


def test_backfill_equals_single_day_runs(spark, data_root, fresh_store):
    small = os.path.join(data_root, "sf0.001")
    days = tables.collect_days(tables.log_lines(spark, small))
    whole = {r.day: r.users for r in daily.new_users_daily(spark, small).collect()}
    for d in days[-3:]:
        single = daily.new_users_daily(spark, small, [d]).collect()
        assert [(r.day, r.users) for r in single] == [(d, whole[d])]


def test_parsed_log_rerun_drops_stale_hours(spark, data_root, fresh_store):
    small = os.path.join(data_root, "sf0.001")
    day = tables.collect_days(tables.log_lines(spark, small))[0]
    path = daily._store(spark, small, "parsed_log")
    stale = spark.createDataFrame([(day, 99, "1.1.1.1", dt.datetime(2000, 1, 1), 200, "/", None, "-")],
                                  "day date, hour int, ip string, ts timestamp_ntz, status smallint, url string, "
                                  "profile string, referer string")
    sinks.write_day_partitions(stale, path, partition_by=("day", "hour"))
    got = daily.parse_daily_log(spark, small, [day])
    assert got.where(F.col("hour") == 99).count() == 0
    assert got.count() == daily.successful_hits(spark, small, [day]).count()


def test_streams_end_equal_to_batch_and_restart_counts_once(spark, data_root, fresh_store):
    small = os.path.join(data_root, "sf0.001")
    batch_hits = _rows(daily.total_hits_daily(spark, small))
    assert _rows(streams.stream_total_hits(spark, small)) == batch_hits
    assert _rows(streams.stream_total_hits(spark, small)) == batch_hits
    assert _rows(streams.stream_sessions(spark, small)) == _rows(daily.sessionize(spark, small))
    assert _rows(streams.stream_new_users(spark, small)) == _rows(daily.new_users_daily(spark, small))
    assert _rows(streams.stream_rating(spark, small)) == _rows(daily.rating_daily(spark, small))
    assert _rows(streams.stream_likes_by_country(spark, small)) == _rows(daily.likes_by_countries_daily(spark, small))
    ingest = _rows(streams.stream_parse_ingest(spark, small))
    assert ingest == _rows(daily.parse_daily_log(spark, small))
    assert _rows(streams.stream_quarantine(spark, small)) == _rows(daily.quarantine_malformed_lines(spark, small))


@pytest.mark.parametrize("partitioned", [False, True])
def test_streams_read_every_part_file(spark, data_root, fresh_store, tmp_path, partitioned):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "access_lines.parquet")).repartition(3)
    writer = lines.write.partitionBy("log_day") if partitioned else lines.write
    writer.parquet(str(tmp_path / "access_lines.parquet"))
    folder = str(tmp_path)
    assert _rows(streams.stream_total_hits(spark, folder)) == _rows(daily.total_hits_daily(spark, folder))
    assert _rows(streams.stream_hits_by_hour(spark, folder)) == _rows(daily.hits_by_hours_daily(spark, folder))
    hits = {(r.day, r.page): r.hour_counts for r in daily.profile_hits_daily(spark, folder).collect()}
    assert {(r.day, r.page): r.hit_counts for r in streams.stream_profile_hits(spark, folder).collect()} == hits


def test_rerun_of_a_day_without_hits_leaves_no_old_rows(spark, fresh_store, tmp_path):
    """A made-up log whose second day is corrected to failures only."""
    folder, first, second = str(tmp_path), dt.date(2025, 3, 1), dt.date(2025, 3, 2)

    def deliver(status):
        rows = [(day, f'1.2.3.4 - - [{day:%d/%b/%Y}:10:00:00 +0300] "GET /id{i} HTTP/1.1" {200 if day == first else status} 5 "-" "x"')
                for day in (first, second) for i in range(3)] + [(first, "broken")] + [(second, "broken")] * (status == 200)
        spark.createDataFrame(rows, "log_day date, line string").write.mode("overwrite").parquet(folder + "/access_lines.parquet")

    jobs = [daily.total_hits_daily, daily.parse_daily_log, daily.profile_hits_daily, daily.quarantine_malformed_lines, daily.session_referers_daily]
    deliver(200)
    before = [job(spark, folder).collect() for job in jobs]
    assert [{row.day for row in rows} for rows in before] == [{first, second}] * len(jobs)
    deliver(404)
    for job, old in zip(jobs, before, strict=True):
        assert job(spark, folder, [second]).count() == 0
        assert sorted(map(str, job(spark, folder).collect())) == sorted(str(row) for row in old if row.day == first)
    keyed = spark.read.parquet(daily._store(spark, folder, "keyed"))
    assert {row.day for row in keyed.select("day").distinct().collect()} == {first}
    objects = daily.stored_referer_objects(spark, folder, [first, second]).collect()
    assert [(row.day, row.session_referers) for row in objects] == [(first, {"-": 1})]


def test_store_of_a_uri_is_the_same_from_any_folder(spark, fresh_store, tmp_path, monkeypatch):
    here = sinks.store_root(spark, "hdfs:///data/weblog")
    monkeypatch.chdir(tmp_path)
    assert sinks.store_root(spark, "hdfs:///data/weblog") == here


def test_day_list_from_partition_folders(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    copy = tmp_path / "partitioned"
    spark.read.parquet(os.path.join(small, "access_lines.parquet")).write.partitionBy("log_day").parquet(
        str(copy / "access_lines.parquet"))
    assert tables.log_day_list(spark, str(copy)) == tables.log_day_list(spark, small)
    day = tables.log_day_list(spark, small)[2]
    assert tables.read_log_day(spark, str(copy), day).count() == tables.read_log_day(spark, small, day).count()
