import os
from pathlib import Path

import pytest

from lendwatch.models.candidates import gradient_boosted_trees, random_forest
from lendwatch.session import build_session
from tests.odd_tables import write_edge_case_tables

_TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Lets sessions created by streaming queries share generated code with the main session.
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _TEST_SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which has enough loans (about 4,000) to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, rows=300)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, rows=0)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of the test."""
    previous_values = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            previous_values.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def quick_candidates():
    """Return two tiny candidate models for testing training jobs where model quality is irrelevant."""
    return {
        "stump": lambda balance: random_forest(balance)
        .setNumTrees(1)
        .setMaxDepth(1)
        .setMinInstancesPerNode(1),
        "boosted": lambda balance: gradient_boosted_trees(balance)
        .setMaxIter(3)
        .setMaxDepth(2),
    }
