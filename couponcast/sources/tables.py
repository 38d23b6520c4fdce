"""Input tables and their declared schemas. Each table is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

ID_FIELDS = ("user_id", "merchant_id", "coupon_id")
RECEIPT_FIELDS = (*ID_FIELDS, "discount_rate", "distance", "date_received")
OFFLINE_FIELDS = (*RECEIPT_FIELDS, "date_used")
ONLINE_FIELDS = (
    "user_id",
    "merchant_id",
    "action_code",
    "coupon_id",
    "discount_rate",
    "date_received",
    "date_used",
)
SCORE_COLUMNS = ("ranker", "classifier", "forest")
FEATURE_COLUMNS = tuple(f"f{index}" for index in range(12))


def text_columns(*names: str) -> dict[str, str]:
    """Declare ``names`` as string columns."""
    return dict.fromkeys(names, "string")


def double_columns(*names: str) -> dict[str, str]:
    """Declare ``names`` as double columns."""
    return dict.fromkeys(names, "double")


def to_ddl(columns: Columns) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as a parameter grid or model metrics."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


@dataclass(frozen=True)
class Source:
    """An input table, always read with its declared schema so that no job depends on schema inference."""

    name: str
    columns: Columns

    def path(self, data_dir: str) -> str:
        """Return the path to the table's Parquet file or directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(to_ddl(self.columns)).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        # The file source requires a directory or a glob; the braces make this a glob, which also matches a single file.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        # By default Spark would skip a late file whose modification time is over a week behind the newest.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(to_ddl(self.columns)).parquet(pattern)

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise if a declared column is missing or has the wrong type. Missing columns would otherwise read as null."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        mismatched = {
            name: data_type
            for name, data_type in self.columns.items()
            if actual_types.get(name) != data_type
        }
        if mismatched:
            raise ValueError(
                f"{self.name} lacks the declared columns {to_ddl(mismatched)}"
            )


_SAMPLE_COLUMNS = {"sample_id": "bigint", "features": "array<double>", "label": "int"}

OFFLINE_LOG = Source(
    "offline_log", {"row_id": "bigint", **text_columns(*OFFLINE_FIELDS)}
)
ONLINE_LOG = Source("online_log", {"row_id": "bigint", **text_columns(*ONLINE_FIELDS)})
SCORING_RECEIPTS = Source(
    "scoring_receipts", {"row_id": "bigint", **text_columns(*RECEIPT_FIELDS)}
)
NEXT_RECEIPTS = Source("next_receipts", SCORING_RECEIPTS.columns)
LOG_LINES = Source(
    "log_lines",
    {"file_name": "string", "line_no": "bigint", **text_columns("feed", "line_text")},
)
LOG_CORRECTIONS = Source(
    "log_corrections",
    {
        "change_id": "bigint",
        "row_id": "bigint",
        "changed_at": "timestamp",
        **text_columns(*OFFLINE_FIELDS),
    },
)
LOGGED_SCORES = Source(
    "logged_scores",
    {"row_id": "bigint", "scored_at": "timestamp", **double_columns(*SCORE_COLUMNS)},
)
FEATURE_ROWS = Source(
    "feature_rows",
    {"row_id": "bigint", **double_columns(*FEATURE_COLUMNS), "label": "int"},
)
SPEND_SEQUENCES = Source("spend_sequences", _SAMPLE_COLUMNS)
VISIT_GRIDS = Source("visit_grids", _SAMPLE_COLUMNS)
