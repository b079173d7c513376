"""Corrections of what was delivered: changed daily files, lines in the wrong
file, and a new IP range file, each carried through to the stored results."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import filters, geo, quality
from logpulse.plans import daily, reports
from logpulse.sources import sinks, tables


# --------------------------------------------------------- changed daily files

def line_digests(lines: DataFrame) -> DataFrame:
    """``day, digest`` of each file's lines: repeats count, their order doesn't."""
    sums = [F.sum(F.xxhash64("line", F.lit(seed)).cast("decimal(20,0)")) for seed in (0, 1)]
    return lines.groupBy("day").agg(F.sha1(F.concat_ws(" ", F.count(F.lit(1)), *sums).cast("binary")).alias("digest"))


def _content_versions(spark: SparkSession, data_dir: str, days) -> dict[_dt.date, str]:
    """The digest of each day's file; only files that were written since the last call are read."""
    path = daily._store(spark, data_dir, "line_digests")
    written, known = tables.day_versions(spark, data_dir, days), sinks.finished_days(spark, path, days)
    found = {day: known.get(str(day), "").partition("-") for day in days}
    stale = [day for day in days if found[day][0] != written[day]]
    new = {row["day"]: row["digest"] for row in line_digests(tables.log_lines(spark, data_dir, stale)).collect()} if stale else {}
    sinks.mark_finished(spark, path, {day: f"{written[day]}-{new.get(day, '')}" for day in stale})
    return {day: new.get(day, "") if day in stale else found[day][2] for day in days}


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored site metrics again whose daily files have other lines than before.

    ``day, metric, before, after``: one row for each result that depends on a
    changed file, with the metric file's content, NULL if there is none.  New
    users also depend on the 13 days before, like streaks on the 2 before.  The
    first run finds every file changed; one without changes computes nothing.
    """
    days = tables.log_day_list(spark, data_dir)
    digests = _content_versions(spark, data_dir, days)
    current, affected = {}, {}
    for metric in reports.SITE_METRICS:
        window = range(daily.LOOKBACKS.get(metric, 0) + 1)
        current[metric] = {day: hashlib.sha1(repr([digests.get(day - _dt.timedelta(days=n), "") for n in window]).encode()).hexdigest() for day in days}
        finished = sinks.finished_days(spark, daily._store(spark, data_dir, f"refreshed/{metric}"), days)
        affected[metric] = [day for day in days if finished.get(str(day)) != current[metric][day]]

    pairs = spark.createDataFrame([(day, metric) for metric, held in affected.items() for day in held], "day date, metric string")
    touched = sorted({day for held in affected.values() for day in held})
    files = daily._store(spark, data_dir, "metric_files")
    sinks.ensure_checkpoint_dir(spark)
    stored = reports.stored_metric_files(spark, data_dir, touched) if tables.exists(spark, f"{files}/day=*") else spark.createDataFrame([], "day date, metric string, content string")
    before = pairs.join(stored.withColumnRenamed("content", "before"), ["day", "metric"], "left").checkpoint()
    if touched:
        reports.refresh_metric_files(spark, data_dir, affected)
    for metric, held in affected.items():
        sinks.mark_finished(spark, daily._store(spark, data_dir, f"refreshed/{metric}"), {day: current[metric][day] for day in held})
        # Files written again with the same lines leave their results as good as new.
        _confirm(spark, data_dir, metric, days)
    _confirm(spark, data_dir, "metric_files", days)
    if not touched:
        return before.withColumn("after", F.lit(None).cast("string"))
    after = reports.stored_metric_files(spark, data_dir, touched).withColumnRenamed("content", "after")
    return before.join(after, ["day", "metric"], "left").select("day", "metric", "before", "after")


def _confirm(spark: SparkSession, data_dir: str, name: str, days) -> None:
    """Note the stored results of ``days`` as those of the present files."""
    if missing := daily.missing_days(spark, data_dir, [name], days):
        sinks.mark_finished(spark, daily._store(spark, data_dir, name), tables.day_versions(spark, data_dir, missing, daily.LOOKBACKS.get(name, 0)))


# ------------------------------------------------------------ misfiled, resent

def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log as it should have been delivered, by day, and return it.

    See :func:`logpulse.operators.quality.repaired_lines`.  The whole repaired
    log is replaced, also days that no longer have a line.
    """
    path = daily._store(spark, data_dir, "repaired_log")
    repaired = quality.repaired_lines(tables.log_lines(spark, data_dir)).repartitionByRange("day", "line")
    sinks.replace_days(repaired, path, ["*"])
    return sinks.read_days(spark, path, schema="line string, copies bigint, moved bigint, day date").select("day", "line", "copies", "moved")


# --------------------------------------------------------------- new IP ranges

FIGURES_SCHEMA = "country string, value bigint, day date, figure string"
ADDRESS_SCHEMA = "ip string, users int, hits bigint, likes bigint, day date"


def store_country_figures(spark: SparkSession, data_dir: str, ranges: DataFrame) -> None:
    """Store users, hits and likes of each day and country under ``ranges``, and of each address.

    The addresses' own figures let a later range file take effect without
    parsing the log again.
    """
    lines, days = daily._inputs(spark, data_dir)
    path = daily._store(spark, data_dir, "address_figures")
    sinks.replace_days(geo.address_figures(filters.counted_requests(lines), filters.successful_hits(lines)), path, days)
    figures = geo.country_figures(sinks.read_days(spark, path, days, schema=ADDRESS_SCHEMA), ranges)
    sinks.replace_days(figures, daily._store(spark, data_dir, "country_figures"), days, ("day", "figure"))


def apply_ip_ranges(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Put ``ranges`` (default: the present range file) into effect for all stored country figures.

    ``day, figure, country, before, after`` for each that changes; 0 where a
    country has no addresses.  Only the days and figures with a change are
    written again, so a second run gives no rows, and one that follows a stop
    completes it.
    """
    path = daily._store(spark, data_dir, "country_figures")
    stored = spark.read.schema(FIGURES_SCHEMA).parquet(path)
    addresses = spark.read.schema(ADDRESS_SCHEMA).parquet(daily._store(spark, data_dir, "address_figures"))
    new = geo.country_figures(addresses, daily._ranges(spark, data_dir) if ranges is None else ranges)
    both = (stored.select("*", F.lit("before").alias("_at")).unionByName(new.select("*", F.lit("after").alias("_at")))
            .groupBy("day", "figure", "country").agg(*(F.coalesce(F.sum(F.when(F.col("_at") == at, F.col("value"))), F.lit(0)).alias(at) for at in ("before", "after"))))
    sinks.ensure_checkpoint_dir(spark)
    both = both.checkpoint()
    changes = both.where("before <> after")
    restated = both.join(F.broadcast(changes.select("day", "figure").distinct()), ["day", "figure"], "left_semi").where("after > 0")
    sinks.write_day_partitions(restated.select("country", F.col("after").alias("value"), "day", "figure"), path, ("day", "figure"))
    return changes
