import os

import pytest

from feedloom.session import build_session
from feedloom.sources.warehouse import Warehouse
from tests.support import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose results that depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests are too short to benefit from the optimising JIT compiler.
    fast_startup_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    java_options = f"{fast_startup_options} -Duser.timezone=America/Santiago -Dderby.stream.error.file={temp_dir}/derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: make_df(spark, schema, rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
