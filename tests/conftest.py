import os
from functools import cache

import pytest

from entitylink.runtime import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparing", "tests.quality")

# The tests run many tiny Spark jobs, so query planning and code generation cost more than execution.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root, tmp_path_factory):
    """Build the sf0.01 dataset with edge-case rows added. It is large enough to measure model quality."""
    return odd_tables.build(f"{data_root}/sf0.01", tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Build the smallest dataset (sf0.001) with edge-case rows added."""
    return odd_tables.build(f"{data_root}/sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def brute_force():
    """Return a factory that caches one brute-force reference instance per class and data directory."""
    return cache(lambda reference_cls, data_dir: reference_cls(data_dir))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
