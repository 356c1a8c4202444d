import os
from pathlib import Path

import pytest

from shelfmargin.session import build_session
from shelfmargin.streaming.landing import Feed
from tests.roughen import fuzz_tables
from tests.tables import WarehouseFixture


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="the folder below TEST_DATA_DIR to run the queries on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(request, data_root, tmp_path_factory) -> str:
    """Return the folder of tables to query, by default a fuzzed copy of the generated tables."""
    if tables_dir := request.config.getoption("tables", None):
        return str(data_root / tables_dir)
    fuzzed_dir = tmp_path_factory.mktemp("tables")
    fuzz_tables(data_root / "sf0.01", fuzzed_dir)
    return str(fuzzed_dir)


@pytest.fixture
def site(spark, settings, tmp_path) -> WarehouseFixture:
    """Return an empty warehouse for a test to populate. Codegen and AQE are off, as they don't help on a few rows."""
    settings(
        {
            "spark.shelfmargin.buckets": "2",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    return WarehouseFixture(spark, tmp_path)


@pytest.fixture
def feed(spark, site) -> Feed:
    (site.root / "landing").mkdir()
    return Feed(spark, str(site.root / "landing"), site.source, site.target)


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
