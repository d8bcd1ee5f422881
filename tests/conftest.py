import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from retail_marts import session
from retail_marts.sources.warehouse import Warehouse

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retail-marts-tests-")
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("retail-marts-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    session.configure(spark)
    yield spark
    spark.stop()


@pytest.fixture
def store(spark):
    return Warehouse(spark, session.new_storage_root(spark, "test"))


def folder(scale: str) -> str:
    return f"{DATA_DIR}/{scale}"
