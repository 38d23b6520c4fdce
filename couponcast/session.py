"""Spark session setup and helpers for configuration, checkpointing and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM won't JIT-compile larger methods, so stages that apply many models run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Fitting and saving many forests repeats the same plans, which should be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "couponcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The master and cluster sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which deployments set to control parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and intermediate tables.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="couponcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the output of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    Unlike ``checkpointed``, this lets Spark prune the scan and gives it accurate size statistics for broadcast joins.
    """
    path = new_run_folder(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *partition_by: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``materialize`` on ``rows`` and also return aggregate metrics observed in the same job."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, *partition_by), observation.get


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently, so executors stay busy while a job waits for its last tasks."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
