"""Look-back metrics: new users (set difference over 13 days) and profiles
liked on three consecutive days (set intersection)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.filters import PAGE_LIKE_MARKER
from logpulse.operators.geo import attach_country

NEW_USER_LOOKBACK_DAYS = 13


def new_user_flags(counted: DataFrame, log_days: DataFrame,
                   lookback: int = NEW_USER_LOOKBACK_DAYS) -> DataFrame:
    """``day, ip, is_new`` for every address written on ``day`` in the files
    of ``day-lookback .. day``, where ``day`` is a file day.

    An address is new on D when none of those files holds a line of it
    written on D-lookback .. D-1; lines written after D or before the
    window are ignored, and ``day`` of the input is the file day.

    Work is on distinct (ip, file day, written day) triples, so a hot
    address contributes a few rows per day pair, however many hits it has.
    A triple names its written day as a candidate, and the span of report days
    in whose window it counts as seen.  Passing over an address's candidates
    and spans in order tells which candidates no span reaches, with no join.
    """
    triples = (counted.where(F.col("ts").isNotNull())
               .select("ip", F.col("day").alias("file_day"), F.to_date("ts").alias("d"))
               .where(F.col("d").between(F.date_sub("file_day", lookback), F.date_add("file_day", lookback)))
               .distinct())
    candidate = F.when(F.col("file_day") <= F.col("d"), F.struct(F.col("d").alias("day"), F.lit(None).cast("date").alias("seen_until")))
    start = F.greatest(F.col("file_day"), F.date_add("d", 1))
    end = F.date_add(F.least("file_day", "d"), lookback)
    span = F.when(start <= end, F.struct(start.alias("day"), end.alias("seen_until")))
    marks = triples.select("ip", F.explode(F.array_compact(F.array(candidate, span))).alias("m")).select("ip", "m.*")
    reached = F.max("seen_until").over(Window.partitionBy("ip").orderBy("day"))
    flagged = marks.withColumn("reached", reached).where("seen_until is null").dropDuplicates(["ip", "day"])
    flagged = flagged.join(F.broadcast(log_days.select("day")), "day")
    return flagged.select("day", "ip", F.coalesce(F.col("reached") < F.col("day"), F.lit(True)).alias("is_new"))


def new_users(flags: DataFrame) -> DataFrame:
    """New users per file day (0 when every address was seen before)."""
    return flags.groupBy("day").agg(F.count_if("is_new").alias("users"))


def new_users_list(flags: DataFrame) -> DataFrame:
    """The new addresses of each day."""
    return flags.where("is_new").select("day", "ip")


def new_users_by_country(flags: DataFrame, ranges: DataFrame) -> DataFrame:
    """New users per (day, country)."""
    return (attach_country(new_users_list(flags), ranges)
            .groupBy("day", "country").agg(F.count(F.lit(1)).alias("users")))


def liked_profiles(counted: DataFrame) -> DataFrame:
    """Distinct (day, profile) liked in a file day: request with ``like=1`` and
    a ``/id<digit>``; the profile is the digits after the last such ``/id``."""
    likes = counted.where(F.col("request").contains(PAGE_LIKE_MARKER)
                          & F.col("request").rlike(r"/id[0-9]"))
    return likes.select("day", F.concat(F.lit("id"), F.regexp_extract("request", r"(?s)^.*/id([0-9]+)", 1))
                        .alias("profile")).distinct()


def like_streaks(counted: DataFrame, days: int = 3) -> DataFrame:
    """``day, profile, streak`` where ``streak`` tells the profile was liked in
    each of the ``days`` files ending on ``day``.  Ordered per profile over its
    distinct liked days, so a group holds at most one row per calendar day."""
    liked = liked_profiles(counted)
    w = Window.partitionBy("profile").orderBy("day")
    back = F.lag("day", days - 1).over(w)
    return liked.withColumn("streak", F.coalesce(F.datediff("day", back) == days - 1, F.lit(False)))


def profile_liked_three_days(streaks: DataFrame) -> DataFrame:
    """Profiles liked on each of the three days, per day with any like."""
    return streaks.groupBy("day").agg(F.count_if("streak").alias("profiles"))


def profiles_liked_three_days_list(streaks: DataFrame) -> DataFrame:
    return streaks.where("streak").select("day", "profile")


WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_users(counted: DataFrame) -> DataFrame:
    """Distinct addresses over the 1, 7 and 30 days ending on each day, and the daily share of the monthly.

    An address counts from each active day on for the window's length.  Where
    such spans touch they are one: only its first day adds a user and only the
    day after its last takes one away, so a daily visitor gives two marks in
    all.  Adding up the marks by day gives the figures.
    """
    days = counted.select("ip", "day").distinct()
    order = Window.partitionBy("ip").orderBy("day")
    near = days.select("ip", "day", F.datediff("day", F.lag("day").over(order)).alias("since"), F.datediff(F.lead("day").over(order), "day").alias("until"))
    marks = F.array(*(
        F.when(edge.isNull() | (edge > length), F.struct(F.date_add("day", shift * length).alias("day"), *(F.lit(step if name == of else 0).alias(of) for of in WINDOWS)))
        for name, length in WINDOWS.items() for edge, shift, step in ((F.col("since"), 0, 1), (F.col("until"), 1, -1))))
    changes = near.select(F.explode(F.array_compact(marks)).alias("m")).groupBy("m.day").agg(*(F.sum(f"m.{name}").alias(name) for name in WINDOWS))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    spine = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    out = spine.join(changes, "day", "left").select("day", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in WINDOWS))
    return out.withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))


def retention_cohorts(new: DataFrame, counted: DataFrame, last_day) -> DataFrame:
    """How many of each day's new users are active on it and on every later day up to ``last_day``.

    ``new`` holds ``day, ip``.  Each address is brought down to one row with its
    active dates and the days it was new on, from which its returns are read.
    """
    active = counted.where(F.col("ts").isNotNull()).select("ip", F.to_date("ts").alias("active")).distinct()
    both = active.select("ip", "active", F.lit(None).cast("date").alias("cohort")).union(new.select("ip", F.lit(None).cast("date"), "day"))
    per_ip = both.groupBy("ip").agg(F.collect_set("active").alias("active"), F.collect_set("cohort").alias("cohorts")).where(F.size("cohorts") > 0)
    seen = per_ip.select("active", F.explode("cohorts").alias("cohort")).select("cohort", F.explode("active").alias("active"))
    returns = seen.where(F.col("active").between(F.col("cohort"), F.lit(last_day))).groupBy("cohort", F.datediff("active", "cohort").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    sizes = new.groupBy(F.col("day").alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    spine = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last_day), "cohort"))).alias("days_after"))
    out = spine.join(returns, ["cohort", "days_after"], "left").withColumn("users", F.coalesce("users", F.lit(0)))
    return out.select("cohort", "days_after", "cohort_size", "users", (F.col("users") / F.col("cohort_size")).alias("share"))
