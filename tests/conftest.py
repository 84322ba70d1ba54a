import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from daywright import bank_calendar
from daywright.session import get_session, using_settings
from tests.awkward import CLOSING_RULES, EdgeCaseTables, write_tables
from tests.compare import NO_BROADCASTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Tests read metrics for every stage. At this limit, Spark evicts even recent stages.
            "spark.ui.retainedStages": "100000",
            # Far from UTC and skips 2011-12-30: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cal(spark):
    return bank_calendar(spark)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows():
    return EdgeCaseTables(seed=1).all()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def closed_month_dir(tmp_path_factory):
    tables = EdgeCaseTables(seed=2, rules=CLOSING_RULES).all()
    return write_tables(tmp_path_factory.mktemp("closed-month"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session setting until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            using_settings(spark, {key: value})
        )


@pytest.fixture
def no_broadcasts(spark):
    with using_settings(spark, NO_BROADCASTS):
        yield
