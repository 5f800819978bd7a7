import os

import pytest

from riskloom.session import build_session
from riskloom.sources.inputs import Inputs
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task to mimic task retries on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with about 16,000 daily transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of realistic tables with enough fraud cases to evaluate model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables containing mostly edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with a model registry and no transactions."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture
def registry(odd):
    return odd.registry


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(with_settings):
    """Force large-table query plans by using more shuffle partitions and disabling automatic broadcast joins."""
    with_settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
