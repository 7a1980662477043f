"""Shared Spark session and dataset fixtures.

Query planning dominates Spark jobs on small tables, so tests marked ``background`` run concurrently in a thread
pool. They may use their parameters and the fixtures in this file, and must not patch global state.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from ambula.session import build_session
from tests.support.random_practice import generate_random_practice
from tests.support.tables import write_folder

# The suite runs thousands of tiny Spark jobs, so minimize the fixed overhead per job.
LOW_OVERHEAD_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, to catch jobs that do not use wall-clock arithmetic."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf | LOW_OVERHEAD_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the realistic sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def cramped(tmp_path_factory) -> str:
    """Return the path to a small random dataset with frequent collisions and dirty data."""
    return write_folder(
        tmp_path_factory.mktemp("cramped"), **generate_random_practice(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(sample, cramped, empty) -> dict[str, str]:
    """Map dataset names to paths for tests parametrized by dataset."""
    return {"sample": sample, "cramped": cramped, "empty": empty}


def per_test_paths(tmp_path: Path) -> dict:
    """Build the values of the function-scoped fixtures."""
    write_tables = partial(write_folder, tmp_path / "source")
    return {
        "tmp_path": tmp_path,
        "folder": write_tables,
        "output": str(tmp_path / "output"),
    }


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes the given rows as a new dataset. Omitted tables are empty."""
    return per_test_paths(tmp_path)["folder"]


@pytest.fixture
def output(tmp_path) -> str:
    """Return an unused output path."""
    return per_test_paths(tmp_path)["output"]


def is_background(item: pytest.Item) -> bool:
    return item.get_closest_marker("background") is not None


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    items.sort(key=is_background)


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, tmp_path_factory):
    """Submit the selected background tests to a thread pool. When pytest reaches one, it waits for the result."""
    pool = ThreadPoolExecutor(6)
    for item in filter(is_background, request.session.items):
        overrides = per_test_paths(tmp_path_factory.mktemp("background"))
        overrides |= item.callspec.params if hasattr(item, "callspec") else {}
        param_names = inspect.signature(item.function).parameters
        arguments = [
            overrides[name] if name in overrides else request.getfixturevalue(name)
            for name in param_names
        ]
        item.runtest = pool.submit(item.function, *arguments).result
    yield
    pool.shutdown(cancel_futures=True)
