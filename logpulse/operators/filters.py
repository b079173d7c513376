"""Row filters and projections over parsed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.columns import profile_id
from logpulse.sources.parse import parse_log_lenient, parse_log_strict

# Like markers: the hourly page jobs look for 'like=1', the SQL jobs for 'like'.
PAGE_LIKE_MARKER = "like=1"
SQL_LIKE_MARKER = "like"

PROFILE_MODES = ["exact", "suffix", "anywhere"]


def successful(log: DataFrame) -> DataFrame:
    """Requests answered with status exactly 200 (201, 304, ... are dropped)."""
    return log.where(F.col("status") == 200)


def successful_hits(lines: DataFrame) -> DataFrame:
    """Strict-parsed requests with status 200: the base of most metrics."""
    return successful(parse_log_strict(lines))


def counted_requests(lines: DataFrame) -> DataFrame:
    """Token-grammar rows whose status token is exactly ``'200'``.

    This is the input of the counting jobs (hits, users, new users, like
    streaks), which accept any line with six tokens.
    """
    return parse_log_lenient(lines).where(F.col("status") == "200")


def is_like(url, marker: str = PAGE_LIKE_MARKER):
    """Case-sensitive substring test on the URL only (never the user agent)."""
    return F.col(url).contains(marker) if isinstance(url, str) else url.contains(marker)


def like_requests(hits: DataFrame) -> DataFrame:
    """One row per hit and like marker found in its URL."""
    markers = F.array(F.lit(PAGE_LIKE_MARKER), F.lit(SQL_LIKE_MARKER))
    found = F.filter(markers, lambda m: F.col("url").contains(m))
    return hits.select("day", "hour", "ip", "ts", "url", F.explode(found).alias("marker"))


def page_views(hits: DataFrame) -> DataFrame:
    """Successful requests that are not likes (URL without ``like=1``)."""
    return hits.where(~F.col("url").contains(PAGE_LIKE_MARKER)).select(
        "day", "hour", "ip", "ts", "url", "referer")


def profile_views(hits: DataFrame, modes=None) -> DataFrame:
    """One row per hit and URL matching mode that yields a profile."""
    modes = modes or PROFILE_MODES
    found = F.filter(
        F.array(*[F.struct(F.lit(m).alias("mode"), profile_id(F.col("url"), m).alias("profile"))
                  for m in modes]),
        lambda s: s["profile"].isNotNull())
    return (hits.select("day", "hour", "ip", "ts", "url", F.explode(found).alias("v"))
            .select("day", "hour", "ip", "ts", "url", "v.mode", "v.profile"))


def profile_views_of(hits: DataFrame, mode: str) -> DataFrame:
    """Hits with the profile of one matching mode (rows without one dropped)."""
    return (hits.withColumn("profile", profile_id(F.col("url"), mode))
            .where(F.col("profile").isNotNull()))
