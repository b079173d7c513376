import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logpulse-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "America/Sao_Paulo")
         .config("spark.logpulse.store", os.path.join(scratch, "store"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture
def fresh_store(spark):
    """A new, empty result store for one test."""
    path = tempfile.mkdtemp(prefix="logpulse-store-")
    old = spark.conf.get("spark.logpulse.store")
    spark.conf.set("spark.logpulse.store", path)
    yield path
    spark.conf.set("spark.logpulse.store", old)
