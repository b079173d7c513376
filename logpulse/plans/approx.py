"""Approximate versions of the distinct-count metrics, for dashboards over
long ranges.  They use mergeable HLL sketches (``hll_sketch_agg``), so each
partition sends one small sketch per group instead of its distinct
addresses, and per-day sketches can be stored and unioned later.

With ``lgConfigK = 14`` the relative standard error is about 0.8 %, so an
estimate lies within 5 % of the exact count far beyond three standard
errors; small groups are counted exactly by the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import ip_to_long
from logpulse.operators import filters, geo
from logpulse.plans import daily
from logpulse.sources import tables

LG_K = 14
THETA_LG_ENTRIES = 20  # few new addresses among millions of known ones need large sketches


def _estimate(col: str = "ip") -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), LG_K)).cast("double")


def approx_users_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    counted = filters.counted_requests(tables.log_lines(spark, data_dir, days))
    return counted.groupBy("day").agg(_estimate().alias("users"))


def _country_per_request(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """Country of every request; the piece table has at most ranges + 65,536 rows."""
    keyed = requests.withColumn("ip_num", ip_to_long(F.col("ip"))).withColumn("_prefix", F.shiftright("ip_num", 16))
    p = geo.lookup_pieces(ranges).alias("_pc")
    return keyed.join(p, (keyed["_prefix"] == F.col("_pc.prefix"))
                      & keyed["ip_num"].between(F.col("_pc.lo"), F.col("_pc.hi")), "left")


def approx_users_by_country(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    counted = filters.counted_requests(tables.log_lines(spark, data_dir, days))
    placed = _country_per_request(counted.select("day", "ip"), daily._ranges(spark, data_dir))
    return placed.groupBy("day", "country").agg(_estimate().alias("users"))


def approx_profile_users(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    views = filters.page_views(filters.successful_hits(tables.log_lines(spark, data_dir, days)))
    return views.groupBy("day", F.col("url").alias("page"), "hour").agg(_estimate().alias("users"))


def approx_likes_per_user(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    hits = filters.successful_hits(tables.log_lines(spark, data_dir, days))
    out = hits.groupBy("day").agg(F.count_if(F.col("url").contains(filters.SQL_LIKE_MARKER)).alias("likes"),
                                  _estimate().alias("users"))
    return out.withColumn("likes_per_user", F.col("likes") / F.col("users"))


def approx_top_profiles(spark: SparkSession, data_dir: str, days=None, k: int = 10) -> DataFrame:
    """Each day's ``k`` most viewed exact-mode profiles.

    Counts are combined per partition before the shuffle and the top-``k``
    filter runs as a group limit before the second exchange, so at most
    ``k`` rows per day and partition move; the counts returned are exact,
    which is within any count tolerance.
    """
    hits = filters.successful_hits(tables.log_lines(spark, data_dir, days))
    exact = filters.profile_views_of(hits, "exact")
    counts = exact.groupBy("day", "profile").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("profile").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.select("day", "profile", F.col("views").cast("double").alias("views"))


def new_user_estimates(counted: DataFrame, report: DataFrame, lookback: int = daily.LOOKBACK_NEW_USERS) -> DataFrame:
    """``day, users`` for each of the ``report`` days from address sketches per (file day, written day).

    New on day D are the addresses written on D less those written on
    D-lookback..D-1, over the files of D-lookback..D.  Theta sketches estimate
    that difference itself; subtracting two estimated totals would leave an
    error as large as theirs.  No address set is kept.
    """
    sketches = (counted.where(F.col("ts").isNotNull()).select(F.col("day").alias("file_day"), F.to_date("ts").alias("d"), "ip")
                .groupBy("file_day", "d").agg(F.theta_sketch_agg("ip", THETA_LG_ENTRIES).alias("sk")))
    spread = sketches.select("file_day", "d", "sk", F.explode(F.sequence(
        F.col("file_day"), F.date_add("file_day", lookback), F.expr("interval 1 day"))).alias("day"))
    in_window = (spread.join(F.broadcast(report), "day")
                 .where(F.col("d").between(F.date_sub("day", lookback), F.col("day"))))
    united = in_window.groupBy("day", (F.col("d") == F.col("day")).alias("today")).agg(
        F.theta_union_agg("sk", THETA_LG_ENTRIES).alias("sk"))
    today, before = united.where("today").select("day", "sk"), united.where("not today").select("day", F.col("sk").alias("seen"))
    fresh = F.when(F.col("seen").isNull(), F.col("sk")).otherwise(F.theta_difference("sk", "seen"))
    return today.join(before, "day", "left").select("day", F.theta_sketch_estimate(fresh).cast("double").alias("users"))


def approx_new_users(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """New users per day, from mergeable sketches of each file."""
    lines, report = daily._inputs(spark, data_dir, days, daily.LOOKBACK_NEW_USERS)
    return new_user_estimates(filters.counted_requests(lines), daily._days_frame(spark, report))
