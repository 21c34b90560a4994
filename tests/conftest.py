import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgersieve.sizing import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING

pytest.register_assert_rewrite("tests.estimates", "tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional-hour UTC offset to expose any use of local time."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session with low size limits so small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "12")
    session.conf.set(BROADCAST_ROWS_SETTING, "1")
    session.conf.set("spark.sql.csv.parser.inputBufferSize", "17")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    session.conf.set("spark.sql.files.openCostInBytes", "1024")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])
