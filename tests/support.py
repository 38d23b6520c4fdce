"""Test helpers for comparing Spark results with DuckDB and plain Python reference results."""

from __future__ import annotations

import csv
import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.models.settings import QUICK, Cascading, Forests
from couponcast.operators import skew
from couponcast.sources.versions import VersionedFolder
from tests.made_up import SOURCES

# The smallest models that still exercise every step, for tests that check behaviour rather than accuracy.
TINY_PROFILE = replace(
    QUICK,
    ranker=replace(QUICK.ranker, rounds=2, depth=3),
    classifier=replace(QUICK.classifier, rounds=2, depth=3),
    forest=replace(QUICK.forest, trees=3, depth=3),
    tree=replace(QUICK.tree, depth=3),
    scanning=Forests(pairs=1, trees=4, min_split=0.4, folds=2),
    cascade=Cascading(Forests(pairs=1, trees=4, min_split=0.4, folds=2), layer_limit=1),
)

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by lowering the hot-key threshold and disabling automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with mock.patch.object(skew, "MIN_HOT_ROWS", 2):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run_in_parallel(actions: Mapping[str, Callable]) -> dict[str, Future]:
    """Run small jobs concurrently, as each alone leaves most cores idle. A failed job raises from its own future."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def run_queries(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> dict[str, Future]:
    """Run queries concurrently and return futures by name. Even the quick profile must meet all accuracy thresholds."""
    return run_in_parallel(
        {query.__name__: partial(query, spark, data_dir, QUICK) for query in queries}
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name, source in SOURCES.items():
            path = Path(source.path(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
    key_columns: int | None = None,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance`` and treating NaNs as equal."""
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: _sort_key(row[:key_columns]))
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(scores: Sequence[float], labels: Sequence[bool]) -> float | None:
    """Compute ROC AUC by brute force, comparing every positive score with every negative score."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    pos = scores[labels][:, None]
    neg = scores[~labels][None, :]
    return (
        float((pos > neg).mean() + (pos == neg).mean() / 2)
        if pos.size and neg.size
        else None
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def read_csv_parts(directory: str) -> list[dict[str, str]]:
    """Read the records from a directory of CSV part files with headers, in file name order."""
    parts = sorted(Path(directory).glob("part-*.csv"))
    return [
        record
        for part in parts
        for record in csv.DictReader(io.StringIO(part.read_text("utf-8")))
    ]


def read_stored_report(spark: SparkSession, output_dir: Path) -> dict:
    """Read the latest metrics report that a job wrote alongside its output."""
    return VersionedFolder(spark, f"{output_dir}/report").latest_report()


def snapshot_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the path of every file under a directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if isinstance(value, str | int) or hasattr(value, "isoformat")
    ]
    return exact_values, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def count_spark_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark tasks it completed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        map(tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}),
    )
    return sum(stage.numCompletedTasks for stage in stages)
