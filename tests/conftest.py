"""Shared pytest fixtures."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from thumbscope.runtime import session_builder, settings

# Skip the optimizing JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
# Use vfork on Linux because a subprocess is spawned for each file.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux")
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("thumbscope-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate production-scale tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "sliced"])
def either_join(request):
    """Run a test with each size-based join strategy: broadcast and sliced."""
    if request.param == "sliced":
        request.getfixturevalue("no_broadcast")
