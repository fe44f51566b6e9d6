"""Shared fixtures for the Spark session and input directories."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchlake.runtime import configure
from pitchlake.sources.store import TableStore
from tests import datasets

# With only a few rows per job, code compilation and buffer allocation dominate the runtime.
FAST_STARTUP_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "80",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=FAST_STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory with a realistic sample of the input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory):
    """Directory with one small league that passes every data quality check."""
    return datasets.write_inputs(
        tmp_path_factory.mktemp("clean"), **datasets.make_staged_league()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory with a few hundred rows containing many nulls, duplicates, ties and malformed values."""
    return datasets.write_inputs(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table exists but is empty."""
    return datasets.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """``stop_at_commit(n)`` makes the n-th subsequent commit fail, simulating a killed job."""

    def inject_failure(commit_number):
        commit_counter = itertools.count(1)
        original_commit = TableStore.commit

        def failing_commit(store):
            if next(commit_counter) == commit_number:
                raise InterruptedError("stopped by the test")
            original_commit(store)

        monkeypatch.setattr(TableStore, "commit", failing_commit)

    return inject_failure
