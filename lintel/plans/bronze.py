"""Bronze: ingest the crawler's export into Parquet, keeping every value as a raw string."""

from pyspark.sql import SparkSession

from lintel.operators.profile import require_non_empty
from lintel.sources.csv_files import read_text_csv
from lintel.sources.tables import StoredTable, write_table


def build_bronze(
    spark: SparkSession, export: str, path: str, **csv_options: str
) -> StoredTable:
    """Overwrite the bronze table from the CSVs under ``export``, using headers as column names.

    If the export has no data rows, raise ``ValueError`` and leave the existing table unchanged.
    """
    raw_df = require_non_empty(read_text_csv(spark, export, **csv_options), export)
    stored_table = write_table(raw_df, path)
    stored_table.report()
    return stored_table
