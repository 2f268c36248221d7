import os

import pytest
from pyspark.sql import SparkSession

from attribution_audit.cli import find_jobs
from attribution_audit.session import build_session
from tests.builders import DataFrameFactory, write_tables
from tests.messy import write_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # DST starts in this zone on 10 March 2024, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with realistic traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many ties, nulls and boundary values."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def run_job(spark: SparkSession, tmp_path):
    """Return a function that runs a job by name on the given events, fraud, downloads and runs rows."""
    return lambda job_name, *tables, **named_tables: find_jobs()[job_name](
        spark, write_tables(tmp_path, *tables, **named_tables)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
