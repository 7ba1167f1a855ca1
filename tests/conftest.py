import os
import shutil
from pathlib import Path

import pytest

from pestle import cli
from pestle.jobs.warehouse import Warehouse
from pestle.session import get_session
from tests.odd_rows import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so the tests run in one that is far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_broadcast_limit(spark):
    yield lambda limit: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_broadcast(set_broadcast_limit):
    """Disable automatic broadcast joins to simulate full scale, where dimensions are too large to broadcast."""
    set_broadcast_limit("-1")


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE partition coalescing, so that a test can inspect the row distribution across shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def built(spark, odd_folder, tmp_path_factory):
    """A complete warehouse, built from the edge-case tables through the CLI."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    cli.main(
        [
            "cycle",
            "--source",
            odd_folder,
            "--warehouse",
            root,
            "--load-id",
            "first",
            "--time",
            "2026-08-14",
        ]
    )
    return Warehouse(spark, root)


@pytest.fixture
def copy(spark, built, tmp_path):
    return Warehouse(spark, str(shutil.copytree(built.root, tmp_path / "copy")))
