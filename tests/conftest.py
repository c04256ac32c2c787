import os
from pathlib import Path

import pytest

from tests.awkward import copy_with_edge_case_rows
from tests.by_hand import ReferencePipeline
from tests.support import InputTables
from tonewatch import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plain_tables(data_root) -> InputTables:
    """Unmodified sample tables, large enough for model training."""
    return InputTables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> InputTables:
    """Sample tables with edge-case rows added. Set TEST_TABLES to use a subdirectory of TEST_DATA_DIR instead."""
    if override_dir := os.environ.get("TEST_TABLES"):
        return InputTables(data_root / override_dir)
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(data_root / "sf0.01", tables_dir)
    return InputTables(tables_dir)


@pytest.fixture(scope="session")
def by_hand(tables) -> ReferencePipeline:
    return ReferencePipeline(tables)
