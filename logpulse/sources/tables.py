"""Readers for the inputs: raw log lines, the IP range file and report requests.

The log arrives as one row per line, ``(log_day, line)``, in a Parquet table
(or as daily text files, see :func:`read_log_files`).  Every reader returns
the line table as ``(day, line)`` with ``day`` the file's day, and filters
on the day column so that the predicate reaches the scan.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LINES = "access_lines"
IP_RANGES = "ip_ranges"
REPORT_REQUESTS = "report_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def spread(lines: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than task slots over all slots, as parsing is CPU-bound.

    A split isn't always work: those of a file with a single row group are
    empty but for one.  Larger scans are left as they are; their splits follow
    ``spark.sql.files.maxPartitionBytes``.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(slots) if lines.rdd.getNumPartitions() < slots else lines


def log_lines(spark: SparkSession, data_dir: str, days=None, lookback: int = 0) -> DataFrame:
    """Raw lines ``(day, line)``; with ``days``, only the files of those days and
    the ``lookback`` days before each.

    They come from the line table or, where the folder has none, from its
    daily text files.
    """
    wanted = None if days is None else {as_date(d) - _dt.timedelta(days=n) for d in days for n in range(lookback + 1)}
    if not has_table(spark, data_dir, ACCESS_LINES):
        return spread(read_log_files(spark, data_dir, log_day_list(spark, data_dir) if wanted is None else wanted))
    lines = read_table(spark, data_dir, ACCESS_LINES).select(F.col("log_day").alias("day"), "line")
    if wanted is None:
        return spread(lines)
    return spread(lines.where(F.col("day").isin(sorted(wanted)) if wanted else F.lit(False)))


def read_log_day(spark: SparkSession, data_dir: str, day) -> DataFrame:
    """Every line of one file day, unchanged (blank, malformed and repeated included)."""
    return log_lines(spark, data_dir, [day])


def read_log_window(spark: SparkSession, data_dir: str, day, days: int) -> DataFrame:
    """Every line of the ``days`` file days ending on ``day``."""
    return log_lines(spark, data_dir, [day], lookback=days - 1)


def _listed(spark: SparkSession, pattern: str) -> list:
    """Status of each file that a path pattern matches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_listed(spark, path))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, table_path(data_dir, name))


def read_log_files(spark: SparkSession, root: str, days) -> DataFrame:
    """Lines of the daily text files ``<root>/<yyyy-mm-dd>/access.log.<yyyy-mm-dd>``.

    ``day`` is taken from the file's path, and only a line feed ends a line;
    missing files are skipped.
    """
    wanted = {as_date(d) for d in days}
    paths = [path for day, path in _log_files(spark, root).items() if day in wanted]
    if not paths:
        return spark.createDataFrame([], "day date, line string")
    text = spark.read.option("lineSep", "\n").text(paths)
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"access\.log\.([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1))
    return text.select(day.alias("day"), F.col("value").alias("line"))


def _log_files(spark: SparkSession, root: str) -> dict[_dt.date, str]:
    """The path of each day's text file."""
    day = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
    found = [status.getPath().toString() for status in _listed(spark, f"{root.rstrip('/')}/{day}/access.log.{day}")]
    return {_dt.date.fromisoformat(path[-10:]): path for path in sorted(found)}


def file_days(lines: DataFrame) -> DataFrame:
    """The distinct file days present in a line table, as ``(day)``."""
    return lines.select("day").distinct()


def collect_days(lines: DataFrame) -> list[_dt.date]:
    """The file days of a line table as a sorted list (one entry per calendar
    day, so this stays small whatever the traffic)."""
    return sorted(r["day"] for r in file_days(lines).collect())


_DAY_FOLDER = re.compile(r"/log_day=([0-9]{4}-[0-9]{2}-[0-9]{2})/")
_DAY_IN_PATH = re.compile(r"(?:/log_day=|/access\.log\.)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)")


def log_day_list(spark: SparkSession, data_dir: str) -> list[_dt.date]:
    """The file days of the line table.

    When the table is stored partitioned by ``log_day``, or the log is in
    daily text files, the days come from path names alone; otherwise the day
    column is scanned.
    """
    if not has_table(spark, data_dir, ACCESS_LINES):
        return sorted(_log_files(spark, data_dir))
    table = read_table(spark, data_dir, ACCESS_LINES)
    found = [_DAY_FOLDER.search(f) for f in table.inputFiles()]
    if found and all(found):
        return sorted({_dt.date.fromisoformat(m.group(1)) for m in found})
    return collect_days(table.select(F.col("log_day").alias("day")))


def day_versions(spark: SparkSession, data_dir: str, days, lookback: int = 0) -> dict[_dt.date, str]:
    """For each of ``days`` a text that changes when the files with its lines, or those of the days before, do."""
    if has_table(spark, data_dir, ACCESS_LINES):
        root = table_path(data_dir, ACCESS_LINES)
        statuses = _listed(spark, f"{root}/log_day=*/*") or _listed(spark, f"{root}/*") or _listed(spark, root)
    else:
        statuses = _listed(spark, f"{data_dir.rstrip('/')}/*/access.log.*")
    files = [(status.getPath().toString(), status.getLen(), status.getModificationTime()) for status in statuses]
    by_day: dict[str, list] = {}
    for file in files:
        named = _DAY_IN_PATH.search(file[0])
        by_day.setdefault(named[1] if named else "", []).append(file)
    found = {}
    for day in map(as_date, days):
        held = [by_day.get(str(day - _dt.timedelta(days=n)), []) for n in range(lookback + 1)]
        found[day] = hashlib.sha1(repr((by_day.get("", []), held)).encode()).hexdigest()[:16]
    return found


def ip_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range file as text fields ``ip_from, ip_to, code, country``, from a table or ``ip_ranges.csv``."""
    if has_table(spark, data_dir, IP_RANGES):
        return read_table(spark, data_dir, IP_RANGES)
    return read_ip_ranges_csv(spark, os.path.join(data_dir, f"{IP_RANGES}.csv"))


def read_ip_ranges_csv(spark: SparkSession, path: str) -> DataFrame:
    """The range file from quoted CSV (lower bound, upper bound, code, name), as text fields.

    An empty field is null without quotes and an empty text within them; for
    that, null has a name of its own that no field holds.
    """
    return (spark.read.schema("ip_from string, ip_to string, code string, country string")
            .option("quote", '"').option("escape", '"').option("nullValue", "\0").option("emptyValue", "").option("multiLine", True).option("mode", "PERMISSIVE").csv(path))


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_REQUESTS)
