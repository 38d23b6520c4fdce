"""Reader for logs delivered as whole CSV files rather than as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.operators.ordering import with_row_number
from couponcast.session import checkpointed
from couponcast.sources.lines import field_value
from couponcast.sources.tables import Source, to_ddl, text_columns


def read_csv_log(
    spark: SparkSession, path: str, source: Source, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder with the schema of ``source``, numbering rows from 0 in file name and line order.

    Each file's header line is skipped; fields are mapped by position and read as strings. A line with the wrong
    field count fails the job, so use ``jobs.ingest`` when malformed lines are expected. ``multi_line`` allows line
    breaks inside quoted fields, at the cost of reading each file in a single task.
    """
    fields = [name for name in source.columns if name != "row_id"]
    reader = spark.read.schema(to_ddl(text_columns(*fields)))
    raw_df = reader.csv(
        path, header=True, mode="FAILFAST", escape='"', multiLine=multi_line
    )
    # _line only orders rows within a file split, and is non-deterministic until checkpointed.
    sort_cols = {
        "_file": F.col("_metadata.file_path"),
        "_offset": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    checkpointed_df = checkpointed(
        raw_df.withColumns(
            sort_cols | {name: field_value(F.col(name)) for name in fields}
        )
    )
    return with_row_number(checkpointed_df, list(sort_cols), "row_id").select(
        *source.columns
    )
