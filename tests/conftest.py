from functools import partial

import pytest

from tablehaul import Database, Warehouse, start_session
from tablehaul.session import report_frame
from tablehaul.storage import generate_unique_name
from tests.expected import get_data_dir
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "tests",
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Build a DataFrame from rows and a schema."""
    return partial(report_frame, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, f"test_{generate_unique_name()}", str(tmp_path / "warehouse")
    )


@pytest.fixture
def database(spark):
    """Create an empty in-memory Derby database embedded in the Spark JVM."""
    return Database(spark, f"jdbc:derby:memory:{generate_unique_name()};create=true")


@pytest.fixture(scope="session")
def sample_tables():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))
