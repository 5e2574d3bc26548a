"""Shared fixtures for the Spark session and sample data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from pollbook.operators.history import ROWS_PER_TASK_SETTING
from pollbook.session import RECOMMENDED_SETTINGS, default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        # Tests are too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone. This zone has a DST transition within the sample data.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture(params=["whole", "cut"])
def any_history_plan(request, spark):
    """Run a test twice: with each key's history in a single task, and split across tasks as for hot keys."""
    with default_settings(
        spark, {ROWS_PER_TASK_SETTING: "8"} if request.param == "cut" else {}
    ):
        yield
