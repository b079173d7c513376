"""Site traffic counts: hits, hourly hits, users and likes per user."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.operators.filters import SQL_LIKE_MARKER
from logpulse.operators.sessions import sessionize


def total_hits(counted: DataFrame) -> DataFrame:
    """Requests per file day (repeats, likes and static files all count)."""
    return counted.groupBy("day").agg(F.count(F.lit(1)).alias("hits"))


def hits_by_hours(hits: DataFrame, per_day: bool = True) -> DataFrame:
    """Hits per written hour, per day (or summed over all days loaded).

    Hours without hits are absent, not zero.
    """
    if per_day:
        return (hits.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("hits"))
                .orderBy("day", "hour"))
    return hits.groupBy("hour").agg(F.count(F.lit(1)).alias("hits")).orderBy("hour")


def users_daily(counted: DataFrame) -> DataFrame:
    """Distinct address texts per day.

    Written as two aggregations (per address, then per day) so that a hot
    address is combined map-side and never fills one task.
    """
    return (counted.select("day", "ip").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("users")))


def likes_per_user(hits: DataFrame, marker: str = SQL_LIKE_MARKER) -> DataFrame:
    """Like requests divided by all distinct addresses of the day."""
    per_ip = hits.groupBy("day", "ip").agg(F.count_if(F.col("url").contains(marker)).alias("likes"))
    out = per_ip.groupBy("day").agg(F.sum("likes").alias("likes"), F.count(F.lit(1)).alias("users"))
    return out.withColumn("likes_per_user", F.col("likes") / F.col("users"))


def hot_addresses(hits: DataFrame, threshold: float | str = "0.01") -> DataFrame:
    """Addresses that make more than ``threshold`` of a day's hits, with their sessions.

    The comparison is in whole numbers, so a share of exactly the threshold
    never qualifies.  Only the hits of qualifying addresses, fewer than
    ``1 / threshold`` a day, are built into sessions.
    """
    least = Fraction(str(threshold))
    per_ip = hits.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("hits"))
    totals = per_ip.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    whole = "decimal(38,0)"
    hot = per_ip.join(totals, "day").where(F.col("hits").cast(whole) * F.lit(least.denominator) > F.col("day_hits").cast(whole) * F.lit(least.numerator))
    visits = sessionize(hits.join(hot.select("day", "ip"), ["day", "ip"], "left_semi")).groupBy("day", "ip").agg(F.count(F.lit(1)).alias("sessions"))
    return hot.join(visits, ["day", "ip"]).select("day", "ip", "hits", "day_hits", (F.col("hits") / F.col("day_hits")).alias("share"), "sessions")


def failing_pages(requests: DataFrame) -> DataFrame:
    """Pages (URLs without their query) with failed requests, per day.

    ``requests`` holds requests of every status.  They are counted per
    address first, which also gives the distinct users that saw a failure.
    """
    page = F.substring_index("url", "?", 1).alias("page")
    client, server = F.col("status").between(400, 499), F.col("status").between(500, 599)
    per_ip = requests.groupBy("day", page, "ip").agg(F.count(F.lit(1)).alias("n"), F.count_if(client).alias("client"), F.count_if(server).alias("server"))
    failed = F.col("client") + F.col("server")
    out = per_ip.groupBy("day", "page").agg(
        F.sum("n").alias("requests"), F.sum("client").alias("client_errors"), F.sum("server").alias("server_errors"), F.count_if(failed > 0).alias("users"))
    failures = F.col("client_errors") + F.col("server_errors")
    return out.where(failures > 0).withColumn("failed_share", failures / F.col("requests"))
