from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from staywise.operators.skew import HOT_KEY_THRESHOLD_CONF
from staywise.session import build_session
from tests.support import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Daylight saving time starts in this zone during the handwritten test stays, and must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample sources sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small() -> str:
    """Sample of about 300 stays, whose small strata cover empty arms, constant outcomes and perfect separation."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Sample of about 3,000 stays, large enough for the models to detect a signal."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(small, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def run(spark: SparkSession) -> Callable[[Callable, str], pa.Table]:
    """Return a function that runs a job on a source directory and caches the result for the test session."""
    return functools.cache(lambda job, source_dir: job(spark, source_dir).toArrow())


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans by lowering the hot key threshold and disabling automatic broadcast joins."""
    settings = {
        HOT_KEY_THRESHOLD_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["plain", "skewed"])
def both_plans(request: pytest.FixtureRequest) -> None:
    if request.param == "skewed":
        request.getfixturevalue("as_if_large")
