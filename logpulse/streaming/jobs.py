"""Streaming versions of the daily jobs: log lines are read as a stream and
the results kept current in stored tables.

Every stream reads ``access_lines`` with Structured Streaming and handles
each micro-batch in ``foreachBatch``:

1. the batch is parsed and reduced to a partial aggregate, written to the
   stream's state table under ``day=<d>/batch=<id>`` (overwrite of that
   partition, so a batch replayed after a restart replaces itself instead
   of counting twice);
2. the result rows of the days the batch touched are recomputed from all
   partials of those days and written with dynamic partition overwrite
   (an upsert of the changed days).

Progress is kept in a checkpoint, so a restarted query resumes after the
last committed batch, and no line is ever dropped for lateness: a late
line only restates its file day.  Partials are small (one row per key and
batch), so recomputing a day reads far less than its raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import profile_id
from logpulse.operators import filters, geo, profiles, retention, sessions
from logpulse.plans import daily
from logpulse.sources import sinks, tables

LINE_SCHEMA = "log_day date, line string"


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The line table under ``source_dir`` as a stream of ``(day, line)``.

    A table that is a folder, partitioned or not, is read with all its part
    files; one that is a single file is picked from the folder around it.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(source_dir, tables.ACCESS_LINES))
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        stream = reader.parquet(table.toString())
    else:
        stream = reader.option("pathGlobFilter", table.getName()).parquet(source_dir)
    return stream.select(F.col("log_day").alias("day"), "line")


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    root = sinks.store_root(spark, data_dir) + f"/streams/{name}"
    return root + "/state", root + "/result", root + "/checkpoint"


def run_stream(spark: SparkSession, data_dir: str, name: str, partial, result, result_schema: str,
               source: DataFrame | None = None) -> DataFrame:
    """Run a stream until the available input is consumed; return its result table.

    ``partial(batch_lines)`` gives the batch's partial aggregate with a
    ``day`` column; ``result(partials)`` turns all partials of some days
    into result rows keyed by ``day``.
    """
    state_path, result_path, checkpoint = _paths(spark, data_dir, name)
    lines = source if source is not None else line_stream(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = partial(batch).withColumn("batch", F.lit(batch_id))
        sinks.ensure_checkpoint_dir(spark)
        part = part.checkpoint()
        days = [r["day"] for r in part.select("day").distinct().collect()]
        if not days:
            return
        sinks.write_day_partitions(part, state_path, partition_by=("day", "batch"))
        partials = spark.read.parquet(state_path).where(F.col("day").isin(days))
        out = result(partials.drop("batch"))
        sinks.ensure_checkpoint_dir(spark)
        sinks.write_day_partitions(out.checkpoint(), result_path)

    query = (lines.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not _exists(spark, result_path):
        return spark.createDataFrame([], result_schema)
    return spark.read.schema(result_schema).parquet(result_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


# ---------------------------------------------------------------- streams

def stream_total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of successful requests per file day."""
    def partial(b):
        return filters.counted_requests(b).groupBy("day").agg(F.count(F.lit(1)).alias("n"))

    def result(p):
        return p.groupBy("day").agg(F.sum("n").cast("bigint").alias("hits"))
    out = run_stream(spark, data_dir, "total_hits", partial, result, "hits bigint, day date")
    return out.select("day", "hits")


def stream_hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of successful requests, kept current per file day."""
    def partial(b):
        return filters.successful_hits(b).groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n"))

    def result(p):
        return p.groupBy("day", "hour").agg(F.sum("n").cast("bigint").alias("hits"))
    out = run_stream(spark, data_dir, "hits_by_hour", partial, result, "hour int, hits bigint, day date")
    return out.select("day", "hour", "hits").orderBy("day", "hour")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt for each day a batch touches, so a late line that
    extends or merges a visit revises it."""
    def partial(b):
        hits = filters.successful_hits(b)
        return hits.groupBy("day", "ip", "ts").agg(F.count(F.lit(1)).alias("n"), F.max("referer").alias("referer"))

    def result(p):
        per_second = p.groupBy("day", "ip", "ts").agg(F.sum("n").alias("n"), F.max("referer").alias("referer"))
        return sessions.sessionize_seconds(per_second)
    out = run_stream(spark, data_dir, "sessions", partial, result,
                     "ip string, start timestamp_ntz, end timestamp_ntz, duration bigint, hits bigint, "
                     "referer string, day date")
    return out.select("day", "ip", "start", "end", "duration", "hits", "referer")


def stream_new_users(spark: SparkSession, data_dir: str,
                     lookback: int = daily.LOOKBACK_NEW_USERS) -> DataFrame:
    """New users per day; the state holds each address's (file day, written
    day) pairs, and a batch restates the report days its files reach."""
    def partial(b):
        c = filters.counted_requests(b).where(F.col("ts").isNotNull())
        return c.select("day", "ip", F.to_date("ts").alias("d")).distinct()

    state_path, result_path, checkpoint = _paths(spark, data_dir, "new_users")
    lines = line_stream(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = partial(batch).withColumn("batch", F.lit(batch_id))
        sinks.ensure_checkpoint_dir(spark)
        part = part.checkpoint()
        file_days = [r["day"] for r in part.select("day").distinct().collect()]
        if not file_days:
            return
        sinks.write_day_partitions(part, state_path, partition_by=("day", "batch"))
        # The files of D-13..D feed report day D: restate every known day
        # that the batch's files reach, from all stored pairs of its window.
        state = spark.read.parquet(state_path).drop("batch")
        known = sorted(r["day"] for r in state.select("day").distinct().collect())
        touched = sorted({d for d in known for f in file_days if f <= d <= f + dt.timedelta(days=lookback)})
        window = state.where(F.col("day").between(F.lit(touched[0] - dt.timedelta(days=lookback)),
                                                  F.lit(touched[-1])))
        counted = window.select("day", "ip", F.col("d").cast("timestamp_ntz").alias("ts"))
        flags = retention.new_user_flags(counted, spark.createDataFrame([(d,) for d in touched], "day date"),
                                         lookback)
        out = retention.new_users(flags)
        sinks.ensure_checkpoint_dir(spark)
        sinks.write_day_partitions(out.checkpoint(), result_path)

    q = (lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not _exists(spark, result_path):
        return spark.createDataFrame([], "day date, users bigint")
    return spark.read.schema("users bigint, day date").parquet(result_path).select("day", "users")


def stream_profile_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's 24 hourly view and visitor counts."""
    def partial(b):
        views = filters.page_views(filters.successful_hits(b))
        return views.groupBy("day", F.col("url").alias("page"), "hour", "ip").agg(F.count(F.lit(1)).alias("n"))

    def result(p):
        per_visit = p.groupBy("day", "page", "hour", "ip").agg(F.sum("n").alias("n"))
        vec = profiles.hourly_vectors_from_visits(per_visit)
        return vec.select("day", "page", F.col("hits").alias("hit_counts"), F.col("users").alias("user_counts"))
    out = run_stream(spark, data_dir, "profile_hits", partial, result,
                     "page string, hit_counts array<bigint>, user_counts array<bigint>, day date")
    return out.select("day", "page", "hit_counts", "user_counts")


def stream_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per country and day.

    The stream's own state remembers which addresses a day has had, whatever
    batch brought them.  A batch passes on only the new ones, so it adds to the
    counts and reads nothing again.
    """
    ranges = daily._ranges(spark, data_dir)
    new = filters.counted_requests(line_stream(spark, data_dir)).select("day", "ip").dropDuplicates(["day", "ip"])

    def result(p):
        return p.groupBy("day", "country").agg(F.sum("users").cast("bigint").alias("users"))
    out = run_stream(spark, data_dir, "users_by_country", lambda b: geo.users_by_country(b, ranges), result,
                     "country string, users bigint, day date", source=new)
    return out.select("day", "country", "users")


def stream_likes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, users and likes per user per country; users are distinct over
    the whole day because the state keeps per-address partials."""
    ranges = daily._ranges(spark, data_dir)

    def partial(b):
        hits = filters.successful_hits(b)
        return hits.groupBy("day", "ip").agg(F.count_if(F.col("url").contains(filters.SQL_LIKE_MARKER)).alias("likes"))

    def result(p):
        per_ip = p.groupBy("day", "ip").agg(F.sum("likes").alias("likes"))
        out = (geo.attach_country(per_ip, ranges).groupBy("day", "country")
               .agg(F.sum("likes").cast("bigint").alias("likes"), F.count(F.lit(1)).alias("users")))
        return out.withColumn("likes_per_user", F.col("likes") / F.col("users"))
    out = run_stream(spark, data_dir, "likes_by_country", partial, result,
                     "country string, likes bigint, users bigint, likes_per_user double, day date")
    return out.select("day", "country", "likes", "users", "likes_per_user").orderBy(
        "day", F.col("country").asc_nulls_last())


def stream_rating(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top profiles of every hour; a batch replaces the rankings of its days."""
    from logpulse.operators.rankings import rank_views

    def partial(b):
        hits = filters.successful_hits(b)
        views = hits.withColumn("profile", profile_id(F.col("url"), "suffix")).where(F.col("profile").isNotNull())
        return views.groupBy("day", "hour", "profile").agg(F.count(F.lit(1)).alias("n"))

    def result(p):
        return rank_views(p.groupBy("day", "hour", "profile").agg(F.sum("n").cast("bigint").alias("views")), k)
    out = run_stream(spark, data_dir, "rating", partial, result,
                     "hour int, rank int, profile string, views bigint, day date")
    return out.select("day", "hour", "rank", "profile", "views").orderBy("day", "hour", "rank")


def stream_parse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse arriving lines into the stored log table (by day, hour and
    batch) and the quarantine (by day and batch); a replayed batch replaces
    its own files, so every line is stored exactly once."""
    root = sinks.store_root(spark, data_dir) + "/streams/parse_ingest"
    table, quarantine, checkpoint = root + "/log", root + "/quarantine", root + "/checkpoint"
    lines = line_stream(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.ensure_checkpoint_dir(spark)
        b = batch.checkpoint()
        rows = daily.parsed_log_rows(filters.successful_hits(b)).withColumn("batch", F.lit(batch_id))
        sinks.write_day_partitions(rows, table, partition_by=("day", "hour", "batch"))
        from logpulse.operators.quality import quarantine_malformed_lines
        rej = quarantine_malformed_lines(b).withColumn("batch", F.lit(batch_id))
        sinks.write_day_partitions(rej, quarantine, partition_by=("day", "batch"))

    q = (lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not _exists(spark, table):
        return spark.createDataFrame([], "day date, hour int, ip string, ts timestamp_ntz, status smallint, "
                                         "url string, profile string, referer string")
    stored = spark.read.schema(daily.PARSED_LOG_SCHEMA + ", batch bigint").parquet(table)
    return stored.select("day", "hour", "ip", "ts", "status", "url", "profile", "referer")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table written by :func:`stream_parse_ingest`."""
    root = sinks.store_root(spark, data_dir) + "/streams/parse_ingest"
    return (spark.read.schema("line string, token_valid boolean, blank boolean, day date, batch bigint")
            .parquet(root + "/quarantine").select("day", "line", "token_valid", "blank"))

