"""Paths that visitors take from profile to profile within a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import profile_id
from logpulse.operators.sessions import in_sessions


def profile_steps(hits: DataFrame) -> DataFrame:
    """``profile, next_profile, steps``: how often a profile is viewed right after another in a visit.

    Other pages in between don't break a step, but they keep a visit going,
    so each second of an address keeps its place among all hits and the
    distinct profiles it viewed then.  Views of one second are taken by
    profile; a profile followed by itself is no step.
    """
    per_second = hits.groupBy("day", "ip", "ts").agg(F.collect_set(profile_id(F.col("url"), "exact")).alias("profiles"))
    viewed = in_sessions(per_second).select("day", "ip", "session", "ts", F.explode("profiles").alias("profile"))
    after = F.lead("profile").over(Window.partitionBy("day", "ip", "session").orderBy("ts", "profile"))
    steps = viewed.select("profile", after.alias("next_profile")).where("profile <> next_profile")
    return steps.groupBy("profile", "next_profile").agg(F.count(F.lit(1)).alias("steps"))


def next_profiles(steps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` profiles most often viewed next, with their share of all steps from the profile."""
    totals = steps.groupBy("profile").agg(F.sum("steps").alias("total"))
    order = Window.partitionBy("profile").orderBy(F.desc("steps"), "next_profile")
    top = steps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, "profile").select("profile", "rank", "next_profile", "steps", (F.col("steps") / F.col("total")).alias("share"))
