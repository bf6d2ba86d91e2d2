"""Parse and audit agency feeds: small CSV files stored one per row, each with its own header.

Columns are resolved by name within each file's row, so parsing and auditing need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    when,
)

from lintel.functions import csv_text
from lintel.layouts import SILVER_COLUMNS

REQUIRED_COLUMNS = tuple(sorted(SILVER_COLUMNS))
FEED_COLUMNS = ("property_id", "address", *SILVER_COLUMNS[1:])


def _with_headers(files: DataFrame) -> DataFrame:
    """Add each file's column ``names`` and its ``missing`` required columns."""
    names = csv_text.column_names(csv_text.extract_header(col("body")))
    return files.withColumn("names", coalesce(names, array())).withColumn(
        "missing", array_except(lit(list(REQUIRED_COLUMNS)), "names")
    )


def _rejection_reason() -> Column:
    return when(size("names") == 0, "empty").when(
        size("missing") > 0, "missing_columns"
    )


def parse_accepted_records(files: DataFrame) -> DataFrame:
    """Parse the files that have all required columns into one all-string row per record."""
    positions = array(*[array_position("names", name) - 1 for name in FEED_COLUMNS])
    records = (
        _with_headers(files)
        .filter(size("missing") == 0)
        .select("file_id", "body", positions.cast("array<int>").alias("positions"))
        .withColumn("record", explode(csv_text.extract_data_records(col("body"))))
        .withColumn("fields", csv_text.split_raw_fields(col("record")))
    )
    values = [
        csv_text.unquote_field(get("fields", col("positions")[index])).alias(name)
        for index, name in enumerate(FEED_COLUMNS)
    ]
    return records.select("file_id", *values)


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_accepted_records` skips, with the rejection reason."""
    return (
        _with_headers(files)
        .filter(size("missing") > 0)
        .select(
            "file_id",
            "file_name",
            _rejection_reason().alias("reason"),
            array_join("missing", ",").alias("missing_columns"),
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's shape, ragged record count, missing columns and validation result."""
    column_count = size("names")
    record_count = size("records")
    ragged = F.filter(
        "records",
        lambda record: size(csv_text.split_raw_fields(record)) != column_count,
    )
    return (
        _with_headers(files)
        .withColumn("records", csv_text.extract_data_records(col("body")))
        .select(
            "file_id",
            column_count.alias("column_count"),
            record_count.cast("long").alias("record_count"),
            size(ragged).cast("long").alias("ragged_records"),
            array_join("missing", ",").alias("missing_columns"),
            _rejection_reason()
            .when(record_count == 0, "no_rows")
            .otherwise("ok")
            .alias("verdict"),
        )
    )
