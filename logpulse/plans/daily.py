"""The daily jobs and table-level queries, each a function of
``(spark, data_dir, ...)`` that reads the input tables under ``data_dir``.

``days`` selects file days to compute (default: every day in the log, a
backfill); jobs with a look-back read the extra files they need.  Jobs that
keep their result write it into the result store (see
:func:`logpulse.sources.sinks.store_root`), replacing only the days they
compute, and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.columns import pack_key, pack_values, profile_id
from logpulse.operators import affinity, filters, geo, journeys, profiles, quality, rankings, retention, sessions, traffic
from logpulse.sources import parse, sinks, tables

LOOKBACK_NEW_USERS = 13
LOOKBACK_LIKE_STREAK = 2
LOOKBACK_LAST_VISITORS = 4


# ----------------------------------------------------------------- helpers

def _inputs(spark: SparkSession, data_dir: str, days=None, lookback: int = 0):
    """(lines, report days) for a run over ``days`` (all file days if None)."""
    lines = tables.log_lines(spark, data_dir, days, lookback)
    if days is None:
        report = tables.log_day_list(spark, data_dir)
    else:
        report = sorted({tables.as_date(d) for d in days})
    return lines, report


def _only(df: DataFrame, days) -> DataFrame:
    return df.where(F.col("day").isin(list(days))) if days else df.where(F.lit(False))


def _days_frame(spark: SparkSession, days) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "day date")


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.read_ip_ranges(tables.ip_range_rows(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    return sinks.store_root(spark, data_dir) + "/" + name


# How many days before its own a metric also reads.
LOOKBACKS = {"new_users": LOOKBACK_NEW_USERS, "metric_files": LOOKBACK_NEW_USERS, "profile_liked_three_days": LOOKBACK_LIKE_STREAK,
             "profile_last_three_liked_users": LOOKBACK_LAST_VISITORS}


def _stored(spark, data_dir, name, df, days) -> DataFrame:
    """Write a per-day metric to the store; return its stored rows for ``days``.

    The days are noted as finished, with the version of the log they are from.
    """
    path = _store(spark, data_dir, name)
    versions = tables.day_versions(spark, data_dir, days, LOOKBACKS.get(name, 0))
    out = sinks.write_daily_metric(df, path, days).select(*df.columns)
    if name == "session_referers":
        _store_referer_objects(spark, data_dir, out, days)
    sinks.mark_finished(spark, path, versions)
    return out


def missing_days(spark: SparkSession, data_dir: str, names, days) -> list:
    """Those of ``days`` of which some stored metric isn't finished, or is from another version of the log."""
    missing = set()
    for name in names:
        finished = sinks.finished_days(spark, _store(spark, data_dir, name), days)
        versions = tables.day_versions(spark, data_dir, days, LOOKBACKS.get(name, 0))
        missing |= {day for day, version in versions.items() if finished.get(str(day)) != version}
    return sorted(missing)


def _store_referer_objects(spark, data_dir, referers: DataFrame, days) -> None:
    """Also keep each day's entry referers as one JSON object, for readers that take a day whole."""
    pairs = F.array_sort(F.collect_list(F.struct("referer", "sessions")))
    objects = referers.groupBy("day").agg(F.to_json(F.map_from_entries(pairs)).alias("content"))
    sinks.write_text_files(objects, _store(spark, data_dir, "session_referers_by_day"), days, ("day",))


def stored_referer_objects(spark: SparkSession, data_dir: str, days) -> DataFrame:
    """``day, session_referers`` from the stored objects of ``days``."""
    stored = _only(sinks.read_text_files(spark, _store(spark, data_dir, "session_referers_by_day")), days).where("content <> ''")
    return stored.select(F.col("day").cast("date").alias("day"), F.from_json("content", "map<string,bigint>").alias("session_referers"))


def _keyed(spark, data_dir, metric: str, df: DataFrame, entity: str, values: str, days) -> None:
    rows = df.select(F.lit(metric).alias("metric"), pack_key(F.col(entity), F.col("day")).alias("row_key"),
                     pack_values(F.col(values)).alias("value"), "day")
    sinks.write_keyed_metric(rows, _store(spark, data_dir, "keyed"), metric, days)


# ---------------------------------------------------------- sources, parse

def read_log_day(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Raw lines of one file day (default: the latest)."""
    if day is None:
        day = tables.log_day_list(spark, data_dir)[-1]
    return tables.read_log_day(spark, data_dir, day)


def read_log_window(spark: SparkSession, data_dir: str, day=None, days: int = 14) -> DataFrame:
    """Raw lines of the ``days`` file days ending on ``day`` (default: the latest)."""
    if day is None:
        day = tables.log_day_list(spark, data_dir)[-1]
    return tables.read_log_window(spark, data_dir, day, days)


def parse_log_strict(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return parse.parse_log_strict(tables.log_lines(spark, data_dir, days))


def parse_log_lenient(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return parse.parse_log_lenient(tables.log_lines(spark, data_dir, days))


def access_log_view(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines = tables.log_lines(spark, data_dir, days)
    parse.register_access_log(spark, lines)
    return spark.table("access_log")


def read_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranges(spark, data_dir)


def ip_country(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    counted = parse.parse_log_lenient(tables.log_lines(spark, data_dir, days))
    return geo.ip_country(counted, _ranges(spark, data_dir))


def successful_hits(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return filters.successful_hits(tables.log_lines(spark, data_dir, days))


def like_requests(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return filters.like_requests(successful_hits(spark, data_dir, days))


def page_views(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return filters.page_views(successful_hits(spark, data_dir, days))


def profile_views(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return filters.profile_views(successful_hits(spark, data_dir, days))


def parsed_log_rows(hits: DataFrame) -> DataFrame:
    """The stored parsed-log layout: successful hits with their suffix-mode profile."""
    return hits.select("day", "hour", "ip", "ts", "status", "url",
                       profile_id(F.col("url"), "suffix").alias("profile"), "referer")


PARSED_LOG_SCHEMA = ("ip string, ts timestamp_ntz, status smallint, url string, profile string, "
                     "referer string, day date, hour int")


def parse_daily_log(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Parse the days' lines once, keep successful requests and store them by
    day and hour.  A rerun replaces every partition of its days."""
    lines, report = _inputs(spark, data_dir, days)
    # Rows of an hour are brought together, or every task would write a file for each hour it meets.
    rows = parsed_log_rows(filters.successful_hits(lines)).hint("rebalance", "day", "hour")
    path = _store(spark, data_dir, "parsed_log")
    sinks.replace_days(rows, path, report, ("day", "hour"))
    stored = sinks.read_days(spark, path, report, schema=PARSED_LOG_SCHEMA)
    return stored.select("day", "hour", "ip", "ts", "status", "url", "profile", "referer")


COUNTED_LOG_SCHEMA = "ip string, ts timestamp_ntz, request string, day date"


def counted_log(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Store the requests that the token grammar counts, by day, and return them.

    Jobs that run together read this table instead of parsing the lines again.
    """
    lines, report = _inputs(spark, data_dir, days)
    rows = filters.counted_requests(lines).select("day", "ip", "ts", "request")
    path = _store(spark, data_dir, "counted_log")
    sinks.replace_days(rows, path, report)
    return sinks.read_days(spark, path, report, schema=COUNTED_LOG_SCHEMA)


@contextmanager
def both_grammars(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Successful hits and counted requests of ``lines``, kept from one pass over them while the block runs."""
    found = parse.successful_requests(lines).select("day", "hit", "counted").where("hit is not null or counted is not null")
    with sinks.kept(found) as requests:
        yield requests.where("hit is not null").select("day", "hit.*"), requests.where("counted is not null").select("day", "counted.*")


# ------------------------------------------------------------------ traffic

def total_hits_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    return _stored(spark, data_dir, "total_hits", traffic.total_hits(filters.counted_requests(lines)), report)


def users_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return traffic.users_daily(filters.counted_requests(tables.log_lines(spark, data_dir, days)))


def hits_by_hours_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = _stored(spark, data_dir, "hits_by_hours", traffic.hits_by_hours(filters.successful_hits(lines)), report)
    return out.orderBy("day", "hour")


def hits_by_hour_of_day(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    hits = filters.successful_hits(tables.log_lines(spark, data_dir, days))
    return traffic.hits_by_hours(hits, per_day=False)


def likes_per_user_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    return _stored(spark, data_dir, "likes_per_user", traffic.likes_per_user(filters.successful_hits(lines)), report)


def hot_addresses_daily(spark: SparkSession, data_dir: str, days=None, threshold: float | str = "0.01") -> DataFrame:
    """Addresses that make more than ``threshold`` of a day's hits, such as shared gateways or crawlers."""
    hits = filters.successful_hits(tables.log_lines(spark, data_dir, days)).select("day", "ip", "ts", "referer")
    return traffic.hot_addresses(hits, threshold)


def failing_pages_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return traffic.failing_pages(parse.parse_log_strict(tables.log_lines(spark, data_dir, days)))


# --------------------------------------------------------------------- geo

def users_by_country_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = geo.users_by_country(filters.counted_requests(lines), _ranges(spark, data_dir))
    return _stored(spark, data_dir, "users_by_country", out, report)


def hits_by_country(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines = tables.log_lines(spark, data_dir, days)
    return geo.hits_by_country(filters.counted_requests(lines), _ranges(spark, data_dir))


def likes_by_countries_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = geo.likes_by_countries(filters.successful_hits(lines), _ranges(spark, data_dir))
    stored = _stored(spark, data_dir, "likes_by_countries", out, report)
    return stored.orderBy("day", F.col("country").asc_nulls_last())


def unresolved_ips_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines = tables.log_lines(spark, data_dir, days)
    return geo.unresolved_ips(filters.counted_requests(lines), _ranges(spark, data_dir))


def ip_range_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.ip_range_quality(tables.ip_range_rows(spark, data_dir))


def country_daily_summary(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Users, hits, likes and likes per user per (day, country), NULL country
    included; a figure its source lacks is NULL.

    The three sources are stacked and grouped once on (day, country), which
    treats the NULL country as a group without a null-safe join.
    """
    lines = tables.log_lines(spark, data_dir, days)
    ranges = _ranges(spark, data_dir)
    pieces = geo.lookup_pieces(ranges)
    counted = filters.counted_requests(lines)
    hits = filters.successful_hits(lines)
    per_ip_counted = counted.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    per_ip_hits = hits.groupBy("day", "ip").agg(F.count_if(F.col("url").contains("like")).alias("likes"))
    a = geo.attach_country(per_ip_counted, ranges, pieces=pieces).select(
        "day", "country", F.lit(1).alias("u"), F.col("n").alias("h"),
        F.lit(None).cast("bigint").alias("l"), F.lit(None).cast("int").alias("lu"))
    b = geo.attach_country(per_ip_hits, ranges, pieces=pieces).select(
        "day", "country", F.lit(None).cast("int").alias("u"), F.lit(None).cast("bigint").alias("h"),
        F.col("likes").alias("l"), F.lit(1).alias("lu"))
    out = a.unionByName(b).groupBy("day", "country").agg(
        F.count("u").alias("u_n"), F.sum("u").alias("users"), F.sum("h").alias("hits"),
        F.sum("l").alias("likes"), F.sum("lu").alias("like_users"))
    return out.select(
        "day", "country", F.col("users").cast("bigint").alias("users"), F.col("hits").cast("bigint").alias("hits"),
        F.col("likes").cast("bigint").alias("likes"), F.col("like_users").cast("bigint").alias("like_users"),
        (F.col("likes") / F.col("like_users")).alias("likes_per_user"))


# ---------------------------------------------------------------- sessions

def sessionize(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return sessions.sessionize(filters.successful_hits(tables.log_lines(spark, data_dir, days)))


def average_session_time_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = sessions.average_session_time(sessions.sessionize(filters.successful_hits(lines)))
    return _stored(spark, data_dir, "average_session_time", out, report)


def session_referers_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = sessions.session_referers(sessions.sessionize(filters.successful_hits(lines)))
    return _stored(spark, data_dir, "session_referers", out, report)


def sessions_by_country(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    s = sessions.sessionize(filters.successful_hits(tables.log_lines(spark, data_dir, days)))
    return sessions.sessions_by_country(s, _ranges(spark, data_dir))


def referer_domains_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return sessions.referer_domains(sessionize(spark, data_dir, days))


def referer_conversion_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Which entry referers bring visits that go on to view and like profiles."""
    return sessions.referer_conversion(successful_hits(spark, data_dir, days))


def next_profiles(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """For each profile, the ten that visitors most often view next in the same visit."""
    return journeys.next_profiles(journeys.profile_steps(successful_hits(spark, data_dir, days)))


# --------------------------------------------------------------- retention

def _new_user_flags(spark, data_dir, days):
    lines, report = _inputs(spark, data_dir, days, LOOKBACK_NEW_USERS)
    flags = retention.new_user_flags(filters.counted_requests(lines), _days_frame(spark, report))
    return flags, report


def new_users_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    flags, report = _new_user_flags(spark, data_dir, days)
    return _stored(spark, data_dir, "new_users", _only(retention.new_users(flags), report), report)


def new_users_list(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    flags, report = _new_user_flags(spark, data_dir, days)
    return _only(retention.new_users_list(flags), report)


def new_users_by_country(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    flags, report = _new_user_flags(spark, data_dir, days)
    return _only(retention.new_users_by_country(flags, _ranges(spark, data_dir)), report)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each day and of the 7 and 30 days ending on it, over the whole log."""
    return retention.active_users(filters.counted_requests(tables.log_lines(spark, data_dir)))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new users come back on every later day.

    The requests that count are stored first, as both steps read them.
    """
    days = tables.log_day_list(spark, data_dir)
    counted = counted_log(spark, data_dir)
    flags = retention.new_user_flags(counted, _days_frame(spark, days))
    return retention.retention_cohorts(retention.new_users_list(flags), counted, days[-1])


def also_liked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten profiles whose likers overlap most with each profile's own, over the whole log."""
    likes = filters.successful_hits(tables.log_lines(spark, data_dir)).where(F.col("url").contains(filters.PAGE_LIKE_MARKER))
    return affinity.also_liked(filters.profile_views_of(likes, "anywhere"))


def profile_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each profile is in the paths that visitors take, over the whole log."""
    sinks.ensure_checkpoint_dir(spark)
    return affinity.profile_influence(journeys.profile_steps(filters.successful_hits(tables.log_lines(spark, data_dir))))


def open_visits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits are open at once in each hour, at peak and on average."""
    return sessions.open_visits(sessions.visits_across_days(filters.successful_hits(tables.log_lines(spark, data_dir))))


def referer_objects_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Each day's entry referers with their visits as one object, stored and read back whole."""
    report = tables.log_day_list(spark, data_dir) if days is None else [tables.as_date(d) for d in days]
    session_referers_daily(spark, data_dir, report)
    return stored_referer_objects(spark, data_dir, report)


def _like_streaks(spark, data_dir, days):
    lines, report = _inputs(spark, data_dir, days, LOOKBACK_LIKE_STREAK)
    return retention.like_streaks(filters.counted_requests(lines)), report


def profile_liked_three_days_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    streaks, report = _like_streaks(spark, data_dir, days)
    out = _only(retention.profile_liked_three_days(streaks), report)
    return _stored(spark, data_dir, "profile_liked_three_days", out, report)


def profiles_liked_three_days_list(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    streaks, report = _like_streaks(spark, data_dir, days)
    return _only(retention.profiles_liked_three_days_list(streaks), report)


# ---------------------------------------------------------------- profiles

def profile_hits_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = profiles.profile_hits(filters.page_views(filters.successful_hits(lines)))
    stored = _stored(spark, data_dir, "profile_hits", out, report)
    _keyed(spark, data_dir, "profile_hits", stored, "page", "hour_counts", report)
    return stored


def profile_users_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    out = profiles.profile_users(filters.page_views(filters.successful_hits(lines)))
    stored = _stored(spark, data_dir, "profile_users", out, report)
    _keyed(spark, data_dir, "profile_users", stored, "page", "hour_counts", report)
    return stored


def profile_hourly(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    hits = filters.successful_hits(tables.log_lines(spark, data_dir, days))
    return profiles.profile_hourly(filters.page_views(hits))


def user_most_visited_profiles_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    exact = filters.profile_views_of(filters.successful_hits(lines), "exact")
    stored = _stored(spark, data_dir, "user_most_visited_profiles", profiles.user_most_visited_profiles(exact), report)
    _keyed(spark, data_dir, "user_most_visited_profiles", stored, "ip", "profiles", report)
    return stored


def profile_last_three_liked_users_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days, LOOKBACK_LAST_VISITORS)
    out = profiles.profile_last_three_liked_users(filters.successful_hits(lines), _days_frame(spark, report))
    stored = _stored(spark, data_dir, "profile_last_three_liked_users", out, report)
    _keyed(spark, data_dir, "profile_last_three_liked_users", stored, "page", "users", report)
    return stored


def last_three_likers(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days, LOOKBACK_LAST_VISITORS)
    return profiles.last_three_likers(filters.successful_hits(lines), _days_frame(spark, report))


def profile_activity_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return profiles.profile_activity(filters.successful_hits(tables.log_lines(spark, data_dir, days)))


def rating_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    lines, report = _inputs(spark, data_dir, days)
    stored = _stored(spark, data_dir, "rating", rankings.rating(filters.successful_hits(lines)), report)
    return stored.orderBy("day", "hour", "rank")


def user_daily_activity(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """One row per (day, address) with a hit: hits, likes, profile views,
    distinct profiles, visits, visit seconds, first and last hit, country."""
    hits = filters.successful_hits(tables.log_lines(spark, data_dir, days))
    exact = profile_id(F.col("url"), "exact")
    per_profile = (hits.withColumn("_p", exact)
                   .groupBy("day", "ip", "_p").agg(
                       F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("url").contains(filters.PAGE_LIKE_MARKER)).alias("l"),
                       F.min("ts").alias("f"), F.max("ts").alias("t")))
    base = per_profile.groupBy("day", "ip").agg(
        F.sum("n").alias("hits"), F.sum("l").alias("likes"),
        F.sum(F.when(F.col("_p").isNotNull(), F.col("n")).otherwise(0)).alias("profile_views"),
        F.count("_p").alias("distinct_profiles"), F.min("f").alias("first_ts"), F.max("t").alias("last_ts"))
    visits = sessions.sessionize(hits).groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("session_seconds"))
    out = geo.attach_country(base.join(visits, ["day", "ip"], "left"), _ranges(spark, data_dir))
    return out.select(
        "day", "ip", F.col("hits").cast("bigint"), F.col("likes").cast("bigint"),
        F.col("profile_views").cast("bigint"), F.col("distinct_profiles").cast("bigint"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("session_seconds"), F.lit(0)).cast("bigint").alias("session_seconds"),
        "first_ts", "last_ts", "country")


# ----------------------------------------------------------------- quality

def parse_quality_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return quality.parse_quality(tables.log_lines(spark, data_dir, days))


def duplicate_lines_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return quality.duplicate_lines(tables.log_lines(spark, data_dir, days))


def misfiled_lines(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return quality.misfiled_lines(tables.log_lines(spark, data_dir, days))


QUARANTINE_SCHEMA = "line string, token_valid boolean, blank boolean, day date"


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Store every strict-rejected line by file day; return the stored rows."""
    lines, report = _inputs(spark, data_dir, days)
    path = _store(spark, data_dir, "quarantine")
    sinks.replace_days(quality.quarantine_malformed_lines(lines), path, report)
    return sinks.read_days(spark, path, report, schema=QUARANTINE_SCHEMA).select("day", "line", "token_valid", "blank")
