import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="tally-out-")


def rows(df, *cols):
    """Sorted list of tuples of the selected columns, for order-free comparison."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=_null_first)


def _null_first(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def lines_df(spark, lines, with_ids=False):
    if with_ids:
        return spark.createDataFrame(
            [(i, l) for i, l in enumerate(lines)], "line_id bigint, line string"
        )
    return spark.createDataFrame([(l,) for l in lines], "line string")
