import os
from pathlib import Path

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables
from touchline.models.boosting import Boosting
from touchline.plans.forecasts.training import match_model_train, season_model_train
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={base_dir}/derby.log",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups in small datasets span partitions as they do at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small edge-case tables (ties, duplicates, nulls, orphaned ids) as lists of dicts. Tests must not mutate them."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small_models(spark, odd_dir, tmp_path_factory):
    """Train small match and season models and return their directory, for tests of code that consumes predictions."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    for train in (match_model_train, season_model_train):
        train(spark, odd_dir, model_dir, Boosting(trees=3, depth=4))
    return model_dir
