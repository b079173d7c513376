"""Log files delivered again, misfiled lines and new range files, on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from logpulse.operators import quality
from logpulse.plans import corrections, daily
from tests.logs import frame, line

FIRST = dt.date(2024, 1, 1)
RANGES = [("0", "167772159", "AA", "A"), ("167772160", "184549375", "BB", "B"), ("184549376", "4294967295", "CC", "C ")]


def rows(df):
    return sorted(map(str, df.collect()))


def deliver(spark, folder, log, overwrite="append"):
    table = spark.createDataFrame([(day, text) for day, text in log], "log_day date, line string").coalesce(1)
    table.write.mode(overwrite).option("partitionOverwriteMode", "dynamic").partitionBy("log_day").parquet(f"{folder}/access_lines.parquet")


@pytest.fixture
def folder(spark, fresh_store, tmp_path):
    spark.createDataFrame(RANGES, "ip_from string, ip_to string, code string, country string").write.parquet(f"{tmp_path}/ip_ranges.parquet")
    return str(tmp_path)


def day_lines(n, urls=("/id1?like=1", "/")):
    day = FIRST + dt.timedelta(days=n)
    return [(day, line(f"1{n % 3}.0.0.{i}", f"{day} 10:00:0{i}", url)) for i, url in enumerate(urls)]


def test_repaired_log(spark, folder):
    a, b = line("1.1.1.1", "2024-01-02 10:00:00", "/"), line("1.1.1.1", "2023-12-30 10:00:00", "/")
    second = FIRST + dt.timedelta(days=1)
    deliver(spark, folder, [(FIRST, a), (second, a), (second, a), (FIRST, b), (FIRST, "broken"), (second, "broken"), (second, "broken "), (second, ""), (second, a + " ")])
    found = {(str(row.day), row.line): (row.copies, row.moved) for row in corrections.repair_log(spark, folder).collect()}
    assert found == {("2024-01-02", a): (3, 1), ("2023-12-30", b): (1, 1), ("2024-01-01", "broken"): (1, 0), ("2024-01-02", "broken"): (1, 0),
                     ("2024-01-02", "broken "): (1, 0), ("2024-01-02", ""): (1, 0), ("2024-01-02", a + " "): (1, 0)}
    again = quality.repaired_lines(corrections.repair_log(spark, folder).select("day", "line"))
    assert {(str(row.day), row.line): (row.copies, row.moved) for row in again.collect()} == dict.fromkeys(found, (1, 0))
    deliver(spark, folder, [(FIRST, "broken")], "overwrite")  # days that lost all their lines are emptied
    deliver(spark, folder, [(second, "broken")], "overwrite")
    assert corrections.repair_log(spark, folder).count() == 2


def test_new_ranges_restate_what_they_change(spark, folder):
    deliver(spark, folder, day_lines(0) + day_lines(0) + day_lines(1) + day_lines(2) + [(FIRST, line("user", "2024-01-01 10:00:00", "/"))])
    ranges = daily._ranges(spark, folder)
    corrections.store_country_figures(spark, folder, ranges.where("country <> 'C '"))
    path = daily._store(spark, folder, "country_figures")
    files = lambda: {f for f in spark.read.parquet(path).inputFiles()}
    before = files()
    found = [tuple(row) for row in corrections.apply_ip_ranges(spark, folder).collect()]
    day = FIRST + dt.timedelta(days=1)
    assert sorted(found) == sorted((d, figure, country, *pair) for d, n in ((day, 1), (day + dt.timedelta(days=1), 1)) for figure, held in (("users", 2), ("hits", 2), ("likes", 1))
                                   for country, pair in (("B", (held, 0)), ("C ", (0, held))))
    kept = {f for f in before if "day=2024-01-01" in f}
    assert kept and before & files() == kept
    assert corrections.apply_ip_ranges(spark, folder).count() == 0
    stored = {(row.day, row.country): row.value for row in spark.read.parquet(path).where("figure = 'users'").collect()}
    assert stored == {(row.day, row.country): row.users for row in daily.users_by_country_daily(spark, folder).collect()}


def test_every_line_counts_in_the_digest_of_its_file(spark):
    log = [("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-02", "b"), ("2024-01-02", "a"), ("2024-01-03", "a"), ("2024-01-03", "b"), ("2024-01-03", "b"), ("2024-01-04", "a"), ("2024-01-04", "b ")]
    digests = {row.day.day: row.digest for row in corrections.line_digests(frame(spark, log)).collect()}
    assert digests[1] == digests[2] and len(set(digests.values())) == 3


def test_repair_reads_each_line_once(spark):
    lines = frame(spark, [("2024-01-01", line("10.0.0.1", "2024-01-01 10:00:00", "/"))])
    plan = quality.repaired_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(line") == 1
