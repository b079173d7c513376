"""Per-page and per-profile metrics: hourly vectors, most visited profiles,
latest visitors and likers, and a per-profile day summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import page_key, profile_id
from logpulse.operators.filters import PAGE_LIKE_MARKER, page_views, profile_views_of

HOURS = list(range(24))


def _hour_vector(value_for_hour) -> F.Column:
    return F.array(*[value_for_hour(h) for h in HOURS])


def profile_hits(views: DataFrame) -> DataFrame:
    """``day, page, hour_counts``: 24 zero-filled hourly counts of page views.

    One aggregation keyed by (day, page) with 24 conditional counts; the
    partial aggregation before the shuffle collapses hot pages such as ``/``.
    """
    counts = [F.count_if(F.col("hour") == h).alias(f"h{h}") for h in HOURS]
    agg = views.groupBy("day", F.col("url").alias("page")).agg(*counts)
    return agg.select("day", "page", _hour_vector(lambda h: F.col(f"h{h}").cast("bigint")).alias("hour_counts"))


def profile_users(views: DataFrame) -> DataFrame:
    """``day, page, hour_counts``: 24 hourly counts of distinct visiting addresses."""
    visits = views.select("day", F.col("url").alias("page"), "hour", "ip").distinct()
    counts = [F.count_if(F.col("hour") == h).alias(f"h{h}") for h in HOURS]
    agg = visits.groupBy("day", "page").agg(*counts)
    return agg.select("day", "page", _hour_vector(lambda h: F.col(f"h{h}").cast("bigint")).alias("hour_counts"))


def _visited_hours(per_visit: DataFrame) -> DataFrame:
    """``day, page, hour, hits, users, first, last``: one narrow row for each hour with a view.

    ``first .. last`` also covers the hours without one up to the next such row
    (and, for a page's first row, those before it), so that the 24 hours are
    complete without holding them all for every page while counting.
    """
    per_hour = per_visit.groupBy("day", "page", "hour").agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("users"))
    order = Window.partitionBy("day", "page").orderBy("hour")
    first = F.when(F.lag("hour").over(order).isNull(), 0).otherwise(F.col("hour"))
    return per_hour.select("*", first.alias("first"), F.coalesce(F.lead("hour").over(order) - 1, F.lit(23)).alias("last"))


def hourly_vectors_from_visits(per_visit: DataFrame) -> DataFrame:
    """``day, page, hits, users``: both 24-slot vectors from views counted per (day, page, hour, ip) as ``n``."""
    hours = _visited_hours(per_visit).groupBy("day", "page").agg(
        F.sort_array(F.collect_list(F.struct("hour", "first", "last", "hits", "users"))).alias("l"))
    zero = F.lit(0).cast("bigint")

    def vector(name: str) -> F.Column:
        return F.flatten(F.transform("l", lambda x: F.concat(
            F.array_repeat(zero, x["hour"] - x["first"]), F.array(x[name]), F.array_repeat(zero, x["last"] - x["hour"]))))
    return hours.select("day", "page", vector("hits").alias("hits"), vector("users").alias("users"))


def profile_hourly(views: DataFrame) -> DataFrame:
    """Long form: 24 rows per (day, page) with hits and distinct users per hour."""
    per_visit = views.groupBy("day", F.col("url").alias("page"), "hour", "ip").agg(F.count(F.lit(1)).alias("n"))
    hours = _visited_hours(per_visit).withColumn("_hour", F.explode(F.sequence("first", "last")))
    figures = [F.when(F.col("_hour") == F.col("hour"), F.col(name)).otherwise(0).alias(name) for name in ("hits", "users")]
    return hours.select("day", "page", F.col("_hour").alias("hour"), *figures)


def user_most_visited_profiles(exact_views: DataFrame) -> DataFrame:
    """``day, ip, profiles``: every profile an address viewed, most viewed first,
    ties by profile text ascending.  Views are counted per profile before
    any list is built, so a list holds one entry per distinct profile."""
    per_profile = exact_views.groupBy("day", "ip", "profile").agg(F.count(F.lit(1)).alias("n"))
    lists = per_profile.groupBy("day", "ip").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("profile").alias("p")))).alias("l"))
    return lists.select("day", "ip", F.transform("l", lambda s: s["p"]).alias("profiles"))


def _newest_first(top: DataFrame) -> DataFrame:
    """``day, page, users``: the (at most k) rows per page as addresses,
    newest second first, equal seconds by address ascending."""
    def cmp(a, b):
        return (F.when(a["ts"] > b["ts"], -1).when(a["ts"] < b["ts"], 1)
                .when(a["ip"] < b["ip"], -1).when(a["ip"] > b["ip"], 1).otherwise(0))
    lists = top.groupBy("day", "page").agg(F.collect_list(F.struct("ts", "ip")).alias("l"))
    return lists.select("day", "page", F.transform(F.array_sort("l", cmp), lambda s: s["ip"]).alias("users"))


def _top_per_group(df: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _spread_to_report_days(df: DataFrame, report_days: DataFrame, days: int) -> DataFrame:
    """Copy each row of file day ``day`` to the report days ``day .. day+days-1``."""
    spread = df.withColumn("report_day", F.explode(F.sequence(
        F.col("day"), F.date_add(F.col("day"), days - 1), F.expr("interval 1 day"))))
    return spread.join(F.broadcast(report_days.select(F.col("day").alias("report_day"))), "report_day")


def profile_last_three_liked_users(hits: DataFrame, report_days: DataFrame, k: int = 3,
                                   days: int = 5) -> DataFrame:
    """Per report day D and page: the addresses of the ``k`` latest distinct
    (page, ip, second) requests over the files of D-4..D, newest first, equal
    seconds by address ascending.  Views count as well as likes and an
    address may appear more than once.

    Each file day keeps only its own top ``k`` per page (enough, since a
    triple in the top ``k`` of the window is in the top ``k`` of its day).
    These are brought together by page before they are spread to the report
    days, so that no row is shuffled once for each of those.
    """
    # Equal triples share a place, so each task drops older ones before any row is shuffled.
    place = F.dense_rank().over(Window.partitionBy("day", "page").orderBy(F.col("ts").desc(), F.col("ip").asc()))
    triples = hits.select("day", page_key(F.col("url")).alias("page"), "ip", "ts")
    daily_top = triples.withColumn("_place", place).where(F.col("_place") <= k).drop("_place").distinct()
    spread = _spread_to_report_days(daily_top.repartition("page"), report_days, days)
    window = spread.select(F.col("report_day").alias("day"), "page", "ip", "ts")
    top = window.withColumn("_place", place).where(F.col("_place") <= k)
    by_place = F.array(*(F.max(F.when(F.col("_place") == n, F.col("ip"))) for n in range(1, k + 1)))
    return top.groupBy("day", "page").agg(F.slice(by_place, F.lit(1), F.max("_place")).alias("users"))


def lookups(hits: DataFrame, report_days: DataFrame, recent: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four lookup metrics by name; ``recent`` also holds the hits of the days before, for the latest visitors."""
    views = page_views(hits)
    return {
        "profile_hits": profile_hits(views),
        "profile_users": profile_users(views),
        "user_most_visited_profiles": user_most_visited_profiles(profile_views_of(hits, "exact")),
        "profile_last_three_liked_users": profile_last_three_liked_users(hits if recent is None else recent, report_days),
    }


def last_three_likers(hits: DataFrame, report_days: DataFrame, k: int = 3, days: int = 5) -> DataFrame:
    """Per report day D and page: up to ``k`` distinct addresses that liked it
    most recently over the files of D-4..D, newest first, ties by address."""
    likes = hits.where(F.col("url").contains(PAGE_LIKE_MARKER))
    latest = likes.groupBy("day", page_key(F.col("url")).alias("page"), "ip").agg(F.max("ts").alias("ts"))
    order = [F.col("ts").desc(), F.col("ip").asc()]
    daily_top = _top_per_group(latest, ["day", "page"], order, k)
    spread = _spread_to_report_days(daily_top, report_days, days)
    window = spread.groupBy(F.col("report_day").alias("day"), "page", "ip").agg(F.max("ts").alias("ts"))
    top = _top_per_group(window, ["day", "page"], order, k)
    return _newest_first(top)


def profile_activity(hits: DataFrame) -> DataFrame:
    """Per (day, profile): views, viewers, likes, likers and the busiest hour.

    Views are exact-mode profile requests; likes are anywhere-mode requests
    whose URL has ``like=1``.  The peak hour breaks ties to the smaller hour.
    """
    exact = hits.withColumn("profile", profile_id(F.col("url"), "exact")).where(F.col("profile").isNotNull())
    liked = (hits.where(F.col("url").contains(PAGE_LIKE_MARKER))
             .withColumn("profile", profile_id(F.col("url"), "anywhere")).where(F.col("profile").isNotNull()))
    per_hour = exact.groupBy("day", "profile", "hour").agg(F.count(F.lit(1)).alias("n"))
    peak = per_hour.groupBy("day", "profile").agg(
        F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).alias("peak_hour"))
    viewers = (exact.groupBy("day", "profile", "ip").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("day", "profile").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("viewers")))
    likers = (liked.groupBy("day", "profile", "ip").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("day", "profile").agg(F.sum("n").alias("likes"), F.count(F.lit(1)).alias("likers")))
    views = viewers.join(peak, ["day", "profile"])
    out = views.join(likers, ["day", "profile"], "full")
    return out.select(
        "day", "profile",
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("viewers"), F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce(F.col("likes"), F.lit(0)).cast("bigint").alias("likes"),
        F.coalesce(F.col("likers"), F.lit(0)).cast("bigint").alias("likers"),
        F.col("peak_hour").cast("int").alias("peak_hour"))
