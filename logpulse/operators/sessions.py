"""Visits (sessions): consecutive requests of one address in one day's file
with no gap above 30 minutes, and the metrics built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import epoch_seconds, from_epoch_seconds, profile_id
from logpulse.operators.filters import PAGE_LIKE_MARKER
from logpulse.operators.geo import attach_country

SESSION_GAP_SECONDS = 1800


def sessionize(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, flags: dict[str, Column] | None = None) -> DataFrame:
    """One row per session: ``day, ip, start, end, duration, hits, referer``.

    A session starts at an address's first hit of the file day and at every
    hit more than ``gap_seconds`` after the previous one.  The entry referer
    is the greatest referer (by code point) among the hits of the first
    second.  ``flags`` adds a column for each condition: whether some hit of
    the session meets it.

    Hits are first combined per (day, ip, second, referer): this bounds every
    address's group by the seconds it was seen in and their referers, so a
    gateway address that makes a large share of all traffic is reduced
    map-side before the ordered pass.  Texts are only ever grouped by, as
    Spark has to sort all rows to aggregate them.
    """
    flags = flags or {}
    per_second = hits.groupBy("day", "ip", "ts", "referer").agg(
        F.count(F.lit(1)).alias("n"), *(F.bool_or(condition).alias(name) for name, condition in flags.items()))
    return sessionize_seconds(per_second, gap_seconds, list(flags))


def in_sessions(per_second: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, first: str | None = None) -> DataFrame:
    """Number each address's sessions of a day: ``session`` of every (day, ip, ts) row.

    With ``first``, a column's greatest value in a session's first second
    replaces its values in the whole session.
    """
    order = Window.partitionBy("day", "ip").orderBy("ts", *([F.desc(first)] if first else []))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("ts").over(order)
    new = prev.isNull() | (epoch_seconds(F.col("ts")) - epoch_seconds(prev) > gap_seconds)
    found = {"session": F.sum("_new").over(so_far)}
    if first:
        found[first] = F.last(F.when(F.col("_new") == 1, F.struct(first)), ignorenulls=True).over(so_far)[first]
    return per_second.withColumn("_new", new.cast("int")).withColumns(found).drop("_new")


def sessionize_seconds(per_second: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, flags=()) -> DataFrame:
    """Sessions from hits already combined per (day, ip, ts, referer) into ``n`` hits and their ``flags``."""
    sessions = in_sessions(per_second, gap_seconds, "referer").groupBy("day", "ip", "session", "referer").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.sum("n").alias("hits"), *(F.bool_or(name).alias(name) for name in flags))
    return sessions.select(
        "day", "ip", "start", "end",
        (epoch_seconds(F.col("end")) - epoch_seconds(F.col("start"))).cast("bigint").alias("duration"),
        F.col("hits").cast("bigint").alias("hits"), "referer", *flags)


def average_session_time(sessions: DataFrame) -> DataFrame:
    """Sessions, total and mean duration per day (one-hit sessions count as 0 s)."""
    out = sessions.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"),
                                      F.sum("duration").alias("total_seconds"))
    return out.withColumn("avg_seconds", F.col("total_seconds") / F.col("sessions"))


def session_referers(sessions: DataFrame) -> DataFrame:
    """Sessions per (day, entry referer); ``-`` is a referer like any other."""
    return sessions.groupBy("day", "referer").agg(F.count(F.lit(1)).alias("sessions"))


def sessions_by_country(sessions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sessions and their mean length per (day, country)."""
    per_ip = sessions.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("secs"))
    out = (attach_country(per_ip, ranges).groupBy("day", "country")
           .agg(F.sum("n").alias("sessions"), F.sum("secs").alias("total_seconds")))
    return out.withColumn("avg_seconds", F.col("total_seconds") / F.col("sessions"))


def referer_domain(referer: Column) -> Column:
    """The host of a URL in lower case, without user and port; ``-`` stays, anything else is NULL."""
    authority = F.regexp_extract(referer, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(referer == "-", "-").when(lower != "", lower)


def referer_domains(sessions: DataFrame) -> DataFrame:
    """Sessions per day and domain of the entry referer; referers without one form a NULL group."""
    return (sessions.groupBy("day", referer_domain(F.col("referer")).alias("domain"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def referer_conversion(hits: DataFrame) -> DataFrame:
    """Per day and entry referer: sessions, and those that view a profile or like one.

    What a session's hits do is carried through the pass that builds it, so
    hits are never joined back to their sessions.
    """
    visits = sessionize(hits, flags={"views": profile_id(F.col("url"), "exact").isNotNull(),
                                     "likes": F.col("url").contains(PAGE_LIKE_MARKER)})
    out = visits.groupBy("day", "referer").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("views").alias("viewing_sessions"),
        F.count_if("likes").alias("liking_sessions"))
    return out.withColumn("like_share", F.col("liking_sessions") / F.col("sessions"))


def visits_across_days(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``ip, start, end`` in epoch seconds of visits that may cross midnight, whatever file their hits lie in.

    Visits are built within each written day first, so that an address's whole
    history is ordered as visits, not as hits.
    """
    seconds = hits.select(F.to_date("ts").alias("day"), "ip", "ts").distinct()
    parts = in_sessions(seconds, gap_seconds).groupBy("day", "ip", "session").agg(
        epoch_seconds(F.min("ts")).alias("start"), epoch_seconds(F.max("ts")).alias("end"))
    order = Window.partitionBy("ip").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("end").over(order) > gap_seconds, F.lit(True))
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("visit", F.sum("apart").over(order))
    return numbered.groupBy("ip", "visit").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("visit")


def open_visits(visits: DataFrame) -> DataFrame:
    """``hour_start, visits, peak_visits, peak_at, mean_visits``: how many visits are open at once in each hour.

    A visit is open from its first to its last second.  Only the seconds in
    which the number changes are kept, at most 3,601 an hour.
    """
    hours = F.sequence(F.floor(F.col("start") / 3600), F.floor(F.col("end") / 3600))
    pieces = visits.select("start", "end", F.explode(hours).alias("hour")).select(
        "hour", F.greatest("start", F.col("hour") * 3600).alias("start"), (F.least("end", F.col("hour") * 3600 + 3599) + 1).alias("end"))
    opened = F.struct(F.col("start").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("visits"), (F.col("end") - F.col("start")).alias("length"))
    closed = F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("visits"), F.lit(0).cast("bigint").alias("length"))
    changes = (pieces.select("hour", F.explode(F.array(opened, closed)).alias("c")).groupBy("hour", "c.second")
               .agg(*(F.sum(f"c.{name}").alias(name) for name in ("change", "visits", "length"))))
    at_once = changes.withColumn("open", F.sum("change").over(Window.partitionBy("hour").orderBy("second")))
    out = at_once.groupBy("hour").agg(F.sum("visits").alias("visits"), F.max(F.struct("open", (-F.col("second")).alias("earliest"))).alias("peak"), F.sum("length").alias("length"))
    return out.select(from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"), "visits", F.col("peak.open").alias("peak_visits"),
                      from_epoch_seconds(-F.col("peak.earliest")).alias("peak_at"), (F.col("length") / 3600).alias("mean_visits"))
