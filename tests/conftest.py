import os
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelftide.session import build_session
from shelftide.sources.store import Store
from tests import awkward
from tests.builders import write_tables
from tests.work import UNUSED_EVENTS

pytest.register_assert_rewrite("tests.compare")

JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
if sys.platform == "linux":
    # Without Hadoop's native library, Spark spawns a chmod process for every file it writes; vfork starts it faster.
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        # `tests.work` reads task metrics from the event log. It doesn't need the query plan text.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": tmp_path_factory.mktemp("events").as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNUSED_EVENTS),
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder that holds the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run all selected cases of a parametrized test in a thread pool; each case then waits for its own result.

    Spark overhead dominates on small inputs, so several concurrent cases take little longer than one.
    """
    futures = {}

    def run_concurrently(test: pytest.Function, check: Callable) -> None:
        for case in request.session.items:
            if case.function is test.function and case not in futures:
                futures[case] = pool.submit(check, **case.callspec.params)
        futures[test].result()

    with ThreadPoolExecutor(4) as pool:
        yield run_concurrently
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
