"""Output tables that support full overwrites, batch appends and upserts by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.operators.grouping import first_row_per_key
from couponcast.operators.joins import join_on
from couponcast.session import checkpointed
from couponcast.sources.tables import Columns, to_ddl
from couponcast.sources.versions import FULL, Version, VersionedFolder

# Batches are compacted into a full version once their read overhead exceeds both half the table size and this minimum,
# which keeps total compaction cost proportional to the read cost saved. The cost of opening a batch is given in bytes.
MIN_PENDING_BYTES = 96 * 2**20
OPENING_COST_BYTES = 4 * 2**20

_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Table:
    """A versioned Parquet table, made up of the latest full version and any batches appended since."""

    def __init__(self, spark: SparkSession, path: str, columns: Columns) -> None:
        self.spark = spark
        self.columns = columns
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.exists()

    def require(self) -> Self:
        """Return this table, or raise if it was never written. A wrong path would otherwise read as an empty table."""
        self.versions.latest()
        return self

    def create(self, rows: DataFrame) -> None:
        """Create the table. Raise if it already exists, since its old batch IDs would still count as committed."""
        if self.exists():
            raise FileExistsError(f"{self.versions.path} already holds a table")
        self.replace(rows)

    def replace(self, rows: DataFrame) -> str:
        """Overwrite the table with ``rows`` and return the path of the new version."""
        return self.versions.add(lambda path: self._write(rows, path))

    def has_batch(self, batch: str | int) -> bool:
        """Return whether a batch with this ID has been committed."""
        return self.versions.exists(f"batch-{batch}")

    def append(self, rows: DataFrame, batch: str | int | None = None) -> None:
        """Append ``rows``. With a ``batch`` ID the write is idempotent, so it is safe to retry."""
        if batch is None:
            self.versions.add(lambda path: self._write(rows, path), "rows")
        elif not self.has_batch(batch):
            self.versions.add(lambda path: self._write(rows, path), f"batch-{batch}")

    def compact_if_due(self) -> None:
        """Compact the table into one version if pending batches slow down reads. Their batch IDs are retained."""
        sizes = [self.versions.size(version) for version in self._current_versions()]
        if len(sizes) > 1 and self._is_worth_rewriting(sizes):
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the table, empty before the first write. Later writes don't affect the result."""
        return self._scan(self._current_paths())

    def _is_worth_rewriting(self, sizes: Sequence[int]) -> bool:
        """Return whether compaction is due.

        Appended rows must be read anyway, so only batches smaller than their opening cost count as overhead.
        """
        return sum(max(OPENING_COST_BYTES - size, 0) for size in sizes) > max(
            MIN_PENDING_BYTES, sum(sizes) / 2
        )

    def _current_versions(self) -> Iterator[Version]:
        for version in self.versions.finished():
            yield version
            if version.label == FULL:
                return

    def _current_paths(self) -> list[str]:
        return [version.path for version in self._current_versions()]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        _cast_to_schema(rows, self.columns).write.parquet(path)


class CsvTable(Table):
    """A table stored as CSV files in the ``write_csv`` format."""

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return read_csv(self.spark, paths, self.columns)

    def _write(self, rows: DataFrame, path: str) -> None:
        write_csv(rows, path, self.columns)


class KeyedTable(Table):
    """A merge-on-read table that keeps the latest row for each key, using null-safe key comparison.

    An upsert writes only the changed rows, so its cost scales with the batch size rather than the table size.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, columns)
        self.key = list(key)

    def upsert(self, rows: DataFrame, batch: str | int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key."""
        self.append(rows, batch)
        self.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        paths = self._current_paths()
        return (
            self._merged(paths).select(*self.columns)
            if len(paths) > 1
            else self._scan(paths)
        )

    def read_settled(self) -> DataFrame:
        """Like ``read``, but checkpoint the result if upserts are pending, so repeated scans merge them only once."""
        return (
            checkpointed(self.read()) if len(self._current_paths()) > 1 else self.read()
        )

    def _is_worth_rewriting(self, sizes: Sequence[int]) -> bool:
        """Return whether compaction is due. Every read merges the upserts, so their full size counts as overhead."""
        *upsert_sizes, base_size = sizes
        return sum(max(size, OPENING_COST_BYTES) for size in upsert_sizes) > max(
            MIN_PENDING_BYTES, base_size / 2
        )

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        """Merge upserts into the base version. The anti join avoids shuffling the base while the upserts are small."""
        *upsert_paths, base_path = paths
        version = F.regexp_extract(
            "_metadata.file_path", "/([0-9]+)[^/]*/[^/]*$", 1
        ).cast("bigint")
        updates = self._scan(upsert_paths).withColumn("_age", -version)
        latest_updates = (
            first_row_per_key(updates, self.key, ["_age"])
            if len(upsert_paths) > 1
            else updates
        )
        unchanged = join_on(
            self._scan([base_path]),
            updates.select(self.key),
            self.key,
            "left_anti",
            null_safe=True,
        )
        return unchanged.unionByName(latest_updates.drop("_age"))


class TotalsTable(KeyedTable):
    """A keyed table of running totals. An upsert increments a key's values without reading them first."""

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        )
        return self._scan(paths).groupBy(self.key).agg(*totals)


def store(rows: DataFrame, path: str) -> Table:
    """Create or overwrite the table at ``path`` with ``rows``, using the DataFrame's schema."""
    table = Table(rows.sparkSession, path, dict(rows.dtypes))
    table.replace(rows)
    return table


def write_csv(rows: DataFrame, path: str, columns: Columns) -> None:
    """Write CSV files with headers to a new folder, preserving whitespace and full double precision."""
    _cast_to_schema(rows, columns).write.options(**_CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, paths: Sequence[str], columns: Columns) -> DataFrame:
    """Read folders of CSV files with headers, mapping fields by position. A malformed line fails the job."""
    reader = spark.read.schema(to_ddl(columns)).options(**_CSV_FORMAT)
    # Any non-default nullValue makes Spark distinguish a quoted empty string from a missing field.
    return reader.csv(
        list(paths),
        mode="FAILFAST",
        nullValue="\0",
        multiLine="string" in columns.values(),
    )


def _cast_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    return rows.selectExpr(
        *(
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in columns.items()
        )
    )
