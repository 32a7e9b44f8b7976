"""Cluster runtime utilities: shared scratch space, reliable checkpoints and concurrent actions."""

import re
import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_THREADS = 16


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_module_by_value(module_name: str) -> None:
    """Pickle the module by value with the tasks that use it, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, such as those that a streaming query copies when it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up the shuffle files of DataFrames built in this context once they are written or checkpointed."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _prepare_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ludolake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the cluster's shared checkpoint directory."""
    return f"{_prepare_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared checkpoint directory, so that it survives executor loss."""
    _prepare_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize `df` like `checkpointed`, but as Parquet, so that downstream reads benefit from column pruning."""
    path = make_scratch_path(df.sparkSession, prefix)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
