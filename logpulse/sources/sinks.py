"""Result storage: day-partitioned metric tables, the parsed log table,
keyed lookup rows, and the small text files the report reader expects.

Every writer replaces only the days it writes (dynamic partition
overwrite), so a rerun of one day leaves the other days untouched and two
identical runs leave identical tables.  Writes go from the executors; no
result passes through the driver.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.logpulse.store"


def store_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder for stored results.

    Taken from the ``spark.logpulse.store`` setting, else a folder under the
    cluster's checkpoint directory.  Only a local session with neither set
    gets a fresh temporary folder (which also becomes its checkpoint
    directory).  With ``data_dir``, results of different inputs are kept
    apart.
    """
    base = spark.conf.get(STORE_CONF, None)
    if not base:
        ckpt = spark.sparkContext.getCheckpointDir()
        if ckpt:
            base = ckpt.rstrip("/") + "/logpulse-store"
        elif spark.sparkContext.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="logpulse-")
            spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
            base = os.path.join(base, "store")
        else:
            raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder")
        spark.conf.set(STORE_CONF, base)
    if data_dir is not None:
        # A URI names the same store from any working directory.
        named = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
        tag = hashlib.sha1(named.encode()).hexdigest()[:12]
        return base.rstrip("/") + "/" + tag
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up as in :func:`store_root` if unset."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        store_root(spark)
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        base = spark.conf.get(STORE_CONF)
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/_checkpoints")
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table of its own while the block runs, so that several jobs share one pass over its input.

    The table is compressed and lies in the store, not in the executors'
    memory; its folder is removed when the block ends.
    """
    spark = df.sparkSession
    path = f"{store_root(spark).rstrip('/')}/kept-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_day_partitions(df: DataFrame, path: str, partition_by=("day",), fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def _partition_files(spark: SparkSession, path: str, partition_by, days, metric: str = "*") -> dict[str, frozenset[str]]:
    """The data files of each partition folder of ``days``, by the folder's relative name; no other folder is listed."""
    wanted = {"day": "{" + ",".join(sorted({str(d) for d in days})) + "}", "metric": metric}
    pattern = spark._jvm.org.apache.hadoop.fs.Path("/".join([path.rstrip("/"), *(f"{c}={wanted.get(c, '*')}" for c in partition_by), "part-*"]))
    found: dict[str, set[str]] = {}
    for status in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        *_, name = parts = status.getPath().toString().split("/")
        found.setdefault("/".join(parts[-1 - len(partition_by):-1]), set()).add(name)
    return {folder: frozenset(names) for folder, names in found.items()}


def replace_days(df: DataFrame, path: str, days, partition_by=("day",), fmt: str = "parquet", metric: str = "*") -> None:
    """Write ``df`` and leave exactly its rows in the partitions of ``days``.

    Partitions of those days that the run has no rows for, such as a day
    whose corrected log holds no hits, are overwritten with an empty table.
    ``metric`` limits this to one metric's partitions.
    """
    spark, days = df.sparkSession, list(days)
    before = _partition_files(spark, path, partition_by, days, metric) if days else {}
    write_day_partitions(df, path, partition_by, fmt)
    if not before:
        return
    after = _partition_files(spark, path, partition_by, days, metric)
    nothing = spark.createDataFrame([], df.drop(*partition_by).schema).coalesce(1)
    for folder in sorted(f for f in before if after.get(f) == before[f]):
        nothing.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{folder}")


def mark_finished(spark: SparkSession, path: str, versions: dict) -> None:
    """Note for each day the version of the input that the results under ``path`` are from.

    A day that rightly has no rows is then known from one never computed.  The
    note is an empty file, named by its time and version; the latest counts.
    """
    for day, version in versions.items():
        note = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_finished/day={day}/{time.time_ns():020d}-{version}")
        note.getFileSystem(spark._jsc.hadoopConfiguration()).create(note, True).close()


def finished_days(spark: SparkSession, path: str, days) -> dict[str, str]:
    """The latest input version noted for each of ``days`` by :func:`mark_finished`."""
    if not days:
        return {}
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_finished/day={{{','.join(map(str, days))}}}/*")
    statuses = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    notes = sorted(status.getPath().toString().split("/")[-2:] for status in statuses)
    return {day.removeprefix("day="): name.partition("-")[2] for day, name in notes}


def read_days(spark: SparkSession, path: str, days=None, schema: str | None = None) -> DataFrame:
    """Read a stored day-partitioned table, optionally only some days."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if days is not None:
        df = df.where(F.col("day").isin([F.lit(d) for d in days]) if days else F.lit(False))
    return df


def write_daily_metric(df: DataFrame, path: str, days=None) -> DataFrame:
    """Store a metric keyed by ``day`` and return the stored rows of its days.

    The returned frame reads the written table, so later use does not
    recompute the metric.
    """
    if days is None:
        write_day_partitions(df, path)
    else:
        replace_days(df, path, days)
    return read_days(df.sparkSession, path, days, schema=_ddl(df))


def _ddl(df: DataFrame) -> str:
    """Schema text with ``day`` last, as partitioned Parquet returns it."""
    fields = [f for f in df.schema.fields if f.name != "day"] + [f for f in df.schema.fields if f.name == "day"]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def write_keyed_metric(df: DataFrame, path: str, metric: str | None = None, days=()) -> None:
    """Store keyed rows ``metric, row_key, value, day`` for lookup.

    The table is partitioned by metric and day, and rows are
    range-partitioned and sorted by key, so Parquet statistics let a lookup
    by key skip most files.  A rerun replaces the (metric, day) partitions
    it writes and leaves every other metric and day alone; with ``metric``
    and ``days``, those without rows are emptied.
    """
    ordered = df.repartitionByRange("metric", "day", "row_key").sortWithinPartitions("metric", "day", "row_key")
    replace_days(ordered, path, days, ("metric", "day"), metric=metric or "*")


def write_text_files(df: DataFrame, path: str, days=(), partition_by=("day", "metric"), value_col: str = "content", metric: str = "*") -> None:
    """One text file per (day, metric) partition holding ``value_col``.

    ``df`` must hold one row per partition.  Files of ``days`` that it has no
    row for are emptied; ``metric`` limits this to one metric's files.
    """
    replace_days(df.select(*partition_by, value_col).repartition(*partition_by), path, days, partition_by, "text", metric)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Inverse of :func:`write_text_files`: ``content`` plus the partition columns.

    Each file is read whole; the line separator the text writer appends is
    removed again.
    """
    df = spark.read.option("wholetext", True).text(path)
    return df.withColumn("content", F.regexp_replace("value", r"\n\z", "")).drop("value")
