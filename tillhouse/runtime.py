"""Spark runtime helpers for shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillhouse/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    # toDF assigns new expression IDs, without which Spark can fail to join the checkpoint back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` with `materialize` and count them in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def spool(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. For many narrow rows, this is smaller and faster to read and count than a checkpoint."""
    return _spill_to_parquet(new_scratch_path(rows.sparkSession, "spool"), rows)


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of `spool`. Writes to a new scratch directory and deletes it on exit."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "spool")
    try:
        yield _spill_to_parquet(scratch_dir, rows)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _spill_to_parquet(path: str, rows: DataFrame) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
