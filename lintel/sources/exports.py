"""Restore, validate and parse crawler CSV exports archived as ``(file_id, line_no, line)`` rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    floor,
    from_csv,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from lintel.functions import csv_text
from lintel.layouts import BRONZE, LISTING_COLUMNS
from lintel.sources import files
from lintel.sources.csv_files import DIALECT
from lintel.sources.tables import read_table, table_path

HEADER_LINE_NO = 1
LINES_PER_CHUNK = 100_000

# Restored files use LF line endings, so a carriage return within a line is treated as data.
CSV_OPTIONS = {"lineSep": "\n"}

_CHUNK_KEYS = ["file_id", "piece"]


def _normalize_csv_line(line: Column) -> Column:
    """Rewrite lines that Spark's CSV reader parses incorrectly, preserving their values.

    The reader skips lines containing only whitespace or control characters such as tabs, and
    treats an opening quote at the end of a line as literal text.
    """
    ends_with_open_quote = line.endswith('"') & (
        element_at(csv_text.split_raw_fields(line), -1) == '"'
    )
    quoted_if_blank = regexp_replace(line, r"\A *+[\x00-\x1f][\x00-\x20]*+\z", '"$0"')
    return when(ends_with_open_quote, concat(line, lit('"'))).otherwise(quoted_if_blank)


def _assign_chunks(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    """Assign each line a chunk index (``piece``) and copy the file's header into every chunk."""
    chunk_index = floor((col("line_no") - HEADER_LINE_NO) / lines_per_piece)
    chunked = lines.withColumns(
        {"piece": chunk_index, "line": _normalize_csv_line(col("line"))}
    )
    headerless_chunks = chunked.filter(col("piece") > 0).select(*_CHUNK_KEYS).distinct()
    headers = lines.filter(col("line_no") == HEADER_LINE_NO).join(
        headerless_chunks, "file_id"
    )
    return chunked.unionByName(headers)


def _write_chunks(chunks: DataFrame, folder: str, mode: str) -> None:
    (
        chunks.repartition(*_CHUNK_KEYS)
        .sortWithinPartitions(*_CHUNK_KEYS, "line_no")
        .select(*_CHUNK_KEYS, "line")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*_CHUNK_KEYS)
        .text(folder)
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Overwrite ``folder`` with the archived lines as CSV files, under ``file_id=N/``.

    Large files are split into chunks that each start with the header, so no single task has to
    write a whole file.
    """
    files.require_replaceable(lines.sparkSession, folder)
    _write_chunks(_assign_chunks(lines, lines_per_piece), folder, "overwrite")


def restore_new_files(lines: DataFrame, landing_dir: str) -> None:
    """Append only the chunks missing from ``landing_dir``, so a stream reads each one once."""
    spark = lines.sparkSession
    chunks = _assign_chunks(lines, LINES_PER_CHUNK)
    if files.exists(spark, landing_dir):
        key_cols = [
            regexp_extract("path", rf".*/{key}=(-?\d+)/", 1) for key in _CHUNK_KEYS
        ]
        existing = files.list_data_files(spark, landing_dir).select(
            *[c.try_cast("long") for c in key_cols]
        )
        chunks = chunks.join(existing.toDF(*_CHUNK_KEYS), _CHUNK_KEYS, "left_anti")
    _write_chunks(chunks, landing_dir, "append")


def ensure_export_restored(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore the archived CSV files to ``folder`` if needed, and return its path.

    Files already restored from the same archive are not rewritten, so a restarted job does not
    treat them as a new export.
    """
    version = files.version(spark, table_path(data_dir, "export_lines"))
    marker = f"{folder}/_restored_{version}.json"
    if not files.exists(spark, marker):
        restore_files(read_table(spark, data_dir, "export_lines"), folder)
        files.write_json(spark, marker, {})
    return folder


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with their ``field_count`` and, if malformed, the ``reason``."""
    line = col("line")
    outline = col("outline")
    field_count = col("field_count")
    reason = (
        when(csv_text.has_unclosed_quote(outline), "unclosed_quote")
        .when(field_count < len(LISTING_COLUMNS), "too_few_fields")
        .when(field_count > len(LISTING_COLUMNS), "too_many_fields")
    )
    return (
        lines.filter((col("line_no") != HEADER_LINE_NO) & ~csv_text.is_blank(line))
        # explode() evaluates this once; a plain column would be recomputed in every filter.
        .withColumn("outline", explode(array(csv_text.outline(line))))
        .withColumn("field_count", csv_text.field_count(outline))
        .select("file_id", "line_no", reason.alias("reason"), "field_count", "line")
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that a permissive reader would silently pad or truncate."""
    return validate_lines(lines).filter(col("reason").isNotNull())


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines using the all-string bronze schema."""
    valid_lines = validate_lines(lines).filter(col("reason").isNull())
    record = from_csv("line", BRONZE.simpleString(), DIALECT | CSV_OPTIONS)
    return valid_lines.select(record.alias("record")).select("record.*")
