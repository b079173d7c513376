"""Input-health measures over the raw lines: grammar coverage, repeats,
misfiled lines and the quarantine of rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.sources.parse import parse_log_lenient, strict_valid, with_grammar_flags, with_written_time


def _digest() -> Column:
    """What equal lines are grouped by, so that their texts aren't shuffled."""
    return F.unhex(F.sha2(F.col("line"), 256)).alias("digest")


def parse_quality(lines: DataFrame) -> DataFrame:
    """Per file day: lines, blank, strict_valid, token_valid, bad_time,
    whole_line_valid and repeated (rows minus distinct lines)."""
    flags = with_grammar_flags(lines).withColumn("bad_time", F.col("token_ok") & ~F.col("token_ts_ok"))
    counted = {"blank": "blank", "strict_valid": "strict_ok", "token_valid": "token_ok",
               "bad_time": "bad_time", "whole_line_valid": "whole_ok"}
    copies = flags.groupBy("day", _digest()).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(flag)).alias(name) for name, flag in counted.items()])
    return copies.groupBy("day").agg(
        F.sum("lines").alias("lines"), *[F.sum(name).alias(name) for name in counted],
        (F.sum("lines") - F.count(F.lit(1))).alias("repeated"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Per file day: lines, distinct_lines, repeated_texts and extra_copies."""
    copies = lines.groupBy("day", _digest()).agg(F.count(F.lit(1)).alias("n"))
    out = copies.groupBy("day").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("n") > 1).alias("repeated_texts"))
    return out.select("day", F.col("lines").cast("bigint"), "distinct_lines", "repeated_texts",
                      (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("extra_copies"))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Every line the strict grammar rejects, unchanged, with whether the token
    grammar keeps it and whether it is blank.  Only rejected lines meet the
    other grammars."""
    flags = with_grammar_flags(strict_valid(lines).where("not strict_ok"))
    return flags.select("day", "line", F.col("token_ok").alias("token_valid"), "blank")


def misfiled_lines(lines: DataFrame) -> DataFrame:
    """Lines whose written date differs from their file day, per (day, written_day)."""
    tok = parse_log_lenient(lines).where(F.col("ts").isNotNull())
    off = tok.select("day", F.to_date("ts").alias("written_day"), "status").where(
        F.col("written_day") != F.col("day"))
    out = off.groupBy("day", "written_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "200").alias("hits"))
    return out.withColumn("late", F.col("written_day") < F.col("day"))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """``day, line, copies, moved``: each line once, under the day it was written.

    A line without a readable time stays in its file.  ``copies`` counts the
    rows that became one, and ``moved`` those of them from another day's file.
    """
    dated = with_written_time(lines).select("day", "line", F.explode(F.array(F.to_date("written"))).alias("written"))
    return (dated.groupBy(F.coalesce("written", "day").alias("right_day"), "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col("written") != F.col("day")).alias("moved"))
            .withColumnRenamed("right_day", "day"))
