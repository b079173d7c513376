"""Logs read from delivered files, lookups from stored results, and erased addresses."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from logpulse.plans import daily
from logpulse.sources import tables
from logpulse.streaming import jobs as streams
from tests.logs import line


def rows(df):
    return sorted(map(str, df.collect()))


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    (tmp_path / "2025-03-01").mkdir()
    (tmp_path / "2025-03-01" / "access.log.2025-03-01").write_bytes("a\rb\r\n\n c\x85\n".encode())
    assert [tuple(row) for row in tables.read_log_day(spark, str(tmp_path), "2025-03-01").collect()] and sorted(
        row.line for row in tables.log_lines(spark, str(tmp_path)).collect()) == sorted(["a\rb\r", "", " c\x85"])
    assert tables.log_lines(spark, str(tmp_path), ["2025-03-02"]).count() == 0


def test_a_file_of_one_row_group_is_spread(spark, data_root):
    """Though the file has several splits, one alone has the rows."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60k")
    try:
        small = os.path.join(data_root, "sf0.001")
        assert 1 < spark.read.parquet(f"{small}/access_lines.parquet").rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        held = tables.log_lines(spark, small).groupBy(F.spark_partition_id()).count().collect()
        assert len(held) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def without_likes(spark, fresh_store, tmp_path):
    """A made-up site log of two days, the second without any like, and requests for it."""
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    log = [(day, line(f"10.0.0.{i}", f"{day} 10:00:0{i}", "/id1")) for day in (first, second) for i in range(3)] + [(first, line("10.0.0.1", f"{first} 11:00:00", "/id1?like=1"))]
    spark.createDataFrame(log, "log_day date, line string").write.partitionBy("log_day").parquet(f"{tmp_path}/access_lines.parquet")
    spark.createDataFrame([("167772160", "184549375", "TT", "Testland")], "ip_from string, ip_to string, code string, country string").write.parquet(f"{tmp_path}/ip_ranges.parquet")
    asked = [(1, "daily", "2025-3-1", "2025-03-03", None, None), (2, "profile", "2025-03-02", "2025-03-02", "id1", "10.0.0.1"), (3, "profile", "2025-03-02", "2025-03-02", "id7", None),
             (4, "profile", "2025-03-01", "2025-03-01", None, None), (5, "daily", "2025-03-02", "2025-03-01", None, None), (6, "weekly", "2025-03-01", "2025-03-01", None, None), (7, "daily", "soon", None, None, None)]
    requests = spark.createDataFrame(asked, "request_id long, api string, start_date string, end_date string, profile_id string, user_ip string")
    requests.write.parquet(f"{tmp_path}/report_requests.parquet")
    return str(tmp_path)


def test_streamed_users_by_country(spark, data_root, fresh_store, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{small}/access_lines.parquet").repartition(4).write.parquet(f"{tmp_path}/access_lines.parquet")
    spark.read.parquet(f"{small}/ip_ranges.parquet").write.parquet(f"{tmp_path}/ip_ranges.parquet")
    expected = rows(daily.users_by_country_daily(spark, str(tmp_path)))
    several = streams.line_stream
    streams.line_stream = lambda spark, folder: several(spark, folder, max_files_per_trigger=1)
    try:
        assert rows(streams.stream_users_by_country(spark, str(tmp_path))) == expected
        assert rows(streams.stream_users_by_country(spark, str(tmp_path))) == expected
    finally:
        streams.line_stream = several
