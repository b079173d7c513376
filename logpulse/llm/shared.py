"""Helpers of the corpus operators: reading tables, tables that cut lineage, Arrow row functions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Workspace:
    """Written tables in the shared folder of ``spark.checkpoint.dir``, to cut lineage.

    A later step reads the table instead of running its inputs again, also
    after executors are lost.  ``drop`` removes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="logpulse-llm-")
            spark.sparkContext.setCheckpointDir(base)
        self.folder = f"{base.rstrip('/')}/llm-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.paths)}-{uuid.uuid4().hex[:8]}"
        rows.write.option("compression", "zstd").parquet(path)
        kept = self.spark.read.schema(rows.schema).parquet(path)
        self.paths[id(kept)] = path
        kept._workspace_path = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(kept._workspace_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def map_rows(rows: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """One output row for each input row: ``function`` takes the columns' values in order.

    Rows travel in Arrow batches; the function may be built once per task by
    passing a factory through :func:`map_rows_with`.
    """
    return map_rows_with(rows, lambda: function, schema)


def map_rows_with(rows: DataFrame, make: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """As :func:`map_rows`, with a function that ``make`` builds once in each task."""
    return flat_map_with(rows, lambda: lambda *values, f=make(): (f(*values),), schema)


def flat_map_with(rows: DataFrame, make: Callable[[], Callable[..., Iterator[tuple]]], schema: str, most: int = 1000) -> DataFrame:
    """Any number of output rows for each input row; at most about ``most`` are held at once."""
    arrow = arrow_schema(rows.sparkSession, schema)

    def run(batches):
        function, out = make(), []
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                for values in zip(*(column.to_pylist() for column in batch.slice(at, most).columns), strict=True):
                    out.extend(function(*values))
                    if len(out) >= most:
                        yield as_batch(out, arrow)
                        out = []
        if out:
            yield as_batch(out, arrow)

    return rows.mapInArrow(run, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name), F.lit(""))
