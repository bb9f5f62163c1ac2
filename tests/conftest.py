"""Shared fixtures for the Spark session, a temporary warehouse and the input data directories."""

import os
from contextlib import contextmanager

import pytest

from pickrank.session import build_session
from pickrank.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def override_conf(values):
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


class InputFolders(dict):
    """Input directories by dataset name. Requesting a sample dataset skips the test if TEST_DATA_DIR is unset."""

    def __missing__(self, size):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input directories for the sample, edge-case (`odd`) and empty datasets."""
    return InputFolders(
        odd=made_up.write_tables(
            tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
        ),
        empty=made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that crashes a job just before it publishes, or just after if `after=True`."""

    @contextmanager
    def crash_on_publish(after=False):
        original_publish = Warehouse._publish

        def failing_publish(*args):
            if after:
                original_publish(*args)
            raise SimulatedCrash("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Warehouse, "_publish", failing_publish)
            yield

    return crash_on_publish
