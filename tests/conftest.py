import os
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.shape import create_local_df
from ludolake.runtime import session_settings
from ludolake.session import build_session
from tests import odd_market

ATTEMPTS_PER_TASK = 2


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(f"local[*,{ATTEMPTS_PER_TASK}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("odd"), odd_market.INPUTS)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table(spark) -> Callable:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def evaluate(table) -> Callable:
    """Return a helper that applies a column function to the given values and collects the results."""

    def apply(
        function: Callable[[Column], Column],
        values: Sequence,
        data_type: str = "string",
    ) -> list:
        input_df = table(f"value {data_type}", *((value,) for value in values))
        return input_df.select(function(F.col("value"))).toArrow().column(0).to_pylist()

    return apply


@pytest.fixture
def configure(spark) -> Callable:
    """Yield a helper that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins, which would not apply to large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
