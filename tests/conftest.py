from __future__ import annotations

import os
from contextlib import ExitStack

import hypothesis
import pytest

from hazardcast.session import build_session, temporary_settings
from tests.awkward import awkward_tables
from tests.support import write_tables

hypothesis.settings.register_profile("repeatable", derandomize=True)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Tests run many tiny queries, for which full JIT compilation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per failed task to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path of the smallest shared dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Create a dataset of edge cases, skewed so that one unit holds a third of the events."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a dataset in which every table is empty except the export header."""
    header = awkward_tables()["export_header"]
    return write_tables(tmp_path_factory.mktemp("empty"), export_header=header)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))
