"""Ingest the crawler export and agency feeds into bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from lintel.plans.bronze import build_bronze
from lintel.sources import exports, feeds
from lintel.sources.tables import read_table, write_table
from lintel.workspace import resolve_output_dir


def bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV export as string columns, padding short rows and truncating long ones.

    Values are not trimmed or cast, so downstream stages can reinterpret them. Headers and blank
    lines are skipped. Raises ``ValueError`` if the export has no data.
    """
    output = resolve_output_dir(spark, output)
    export_path = exports.ensure_export_restored(spark, data_dir, f"{output}/export")
    return build_bronze(
        spark, export_path, f"{output}/bronze", **exports.CSV_OPTIONS
    ).table


def export_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid export lines to bronze; quarantine and return malformed lines with a reason.

    A line is malformed if it has an unclosed quote or does not have exactly 28 fields. Padding or
    truncating it could mask misaligned columns.
    """
    output = resolve_output_dir(spark, output)
    lines = read_table(spark, data_dir, "export_lines")
    write_table(exports.parse_valid_records(lines), f"{output}/bronze")
    return write_table(exports.get_malformed_lines(lines), f"{output}/quarantine").table


def feed_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all valid feed files into one table and record the rejected files.

    Header order and formatting vary by agency, so columns are matched by name, ignoring case and
    surrounding spaces. A file is valid if it has every column in the silver schema.
    """
    output = resolve_output_dir(spark, output)
    files = read_table(spark, data_dir, "feed_files")
    write_table(feeds.get_rejected_files(files), f"{output}/refused")
    return write_table(feeds.parse_accepted_records(files), f"{output}/bronze").table


def feed_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents and validation status of each feed file.

    ``verdict`` is 'empty', 'missing_columns', 'no_rows' or 'ok'. Ragged records, whose field count
    differs from the header's, are counted but do not cause the file to be rejected.
    """
    return feeds.audit_files(read_table(spark, data_dir, "feed_files"))
