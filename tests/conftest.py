"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from outturn import schemas
from outturn.plans.projects import ProjectRegistry
from outturn.session import build_session
from tests import odd_rows
from tests.delivered_files import EDGE_CASE_FILES
from tests.support import table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """A session with small-input optimizations disabled, so operators plan as on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "as_if_large"])
def any_size(request) -> SparkSession:
    """Parametrize a test over the `spark` and `as_if_large` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> Path:
    """Sample tables large enough to cover every kind of data quality issue and to train models."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory) -> Path:
    """The smallest sample tables, extended with all edge-case rows and files."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        on_top_of=data_root / "sf0.001",
        budget_rows=odd_rows.BUDGET_ROWS,
        expense_rows=odd_rows.EXPENSE_ROWS,
        landing_files=[
            (name, odd_rows.DEFAULT_RECEIVED_AT, content)
            for name, content in EDGE_CASE_FILES.items()
        ],
        pinned_rates=odd_rows.PINNED_RATES,
        project_aliases=odd_rows.ALIASES,
        project_registry=odd_rows.REGISTRY,
        rate_responses=odd_rows.RATE_RESPONSES,
    )


@pytest.fixture(scope="session")
def skewed_tables(odd_tables, tmp_path_factory) -> Path:
    """The edge-case tables plus a hot key: one budget line with half of the ledger rows."""
    output_dir = tmp_path_factory.mktemp("skewed")
    return write_tables(
        output_dir, on_top_of=odd_tables, expense_rows=odd_rows.HOT_KEY_ROWS
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def projects(spark) -> ProjectRegistry:
    return ProjectRegistry(
        table(spark, schemas.PROJECT_REGISTRY, odd_rows.REGISTRY),
        table(spark, schemas.PROJECT_ALIASES, odd_rows.ALIASES),
    )


@pytest.fixture(scope="session")
def rates(spark) -> DataFrame:
    return table(spark, schemas.PINNED_RATES, odd_rows.PINNED_RATES)
