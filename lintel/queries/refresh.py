"""End-to-end runs from the CSV export. Reruns with the same ``output`` resume or are no-ops."""

from pyspark.sql import DataFrame, SparkSession

from lintel.plans.features import with_label, with_size_features
from lintel.plans.matrix import MATRIX_COLUMNS, ModelMatrix
from lintel.plans.refresh import RefreshPipeline
from lintel.plans.training import TrainingSettings
from lintel.sources.exports import CSV_OPTIONS, ensure_export_restored
from lintel.sources.tables import read_report, write_table
from lintel.workspace import resolve_output_dir, create_summary_df


def csv_to_gold_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the bronze, silver and gold tables from the export, and return the gold table."""
    output = resolve_output_dir(spark, output)
    export_path = ensure_export_restored(spark, data_dir, f"{output}/export")
    pipeline = RefreshPipeline(spark, export_path, output, CSV_OPTIONS)
    pipeline.run(through="gold")
    return pipeline.table("gold")


def stage_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build bronze, silver, gold and the model matrix, and return the reports stored with them.

    The result has one row per stage and column, with the column's data type and null count, and
    the stage's shape and input row count.
    """
    output = resolve_output_dir(spark, output)
    gold = csv_to_gold_refresh(spark, data_dir, output)
    matrix = ModelMatrix.of(with_size_features(with_label(gold))).table.select(
        *MATRIX_COLUMNS
    )
    gold_row_count = read_report(spark, f"{output}/gold")["row_count"]
    write_table(matrix, f"{output}/matrix").store_report(gold_row_count)

    rows = []
    for stage in ("bronze", "silver", "gold", "matrix"):
        report = read_report(spark, f"{output}/{stage}")
        counts = report["rows_in"], report["row_count"], len(report["columns"])
        for position, column in enumerate(report["columns"], start=1):
            rows.append(
                (
                    stage,
                    column["name"],
                    position,
                    column["type"],
                    *counts,
                    column["null_count"],
                )
            )
    return create_summary_df(
        spark,
        rows,
        "stage string, column_name string, column_no int, data_type string, "
        "rows_in long, row_count long, column_count int, null_count long",
    )


def csv_to_models_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run all five stages, and return each model's metrics with the row count of each table."""
    output = resolve_output_dir(spark, output)
    export_path = ensure_export_restored(spark, data_dir, f"{output}/export")
    stage_results = RefreshPipeline(
        spark, export_path, output, CSV_OPTIONS, training=settings
    ).run()
    row_counts = [
        stage_results[stage]["rows"] for stage in ("bronze", "silver", "gold")
    ]
    rows = [
        (
            row["model"],
            *row_counts,
            row["train_rows"],
            row["test_rows"],
            row["rmse"],
            row["r2"],
        )
        for row in stage_results["training"]["metrics"]
    ]
    return create_summary_df(
        spark,
        rows,
        "model string, bronze_rows long, silver_rows long, gold_rows long, "
        "train_rows long, test_rows long, rmse double, r2 double",
    )
