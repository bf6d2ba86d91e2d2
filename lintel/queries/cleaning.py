"""Clean raw listings into the silver schema and report data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from lintel.layouts import COORDINATES, REGION_LEVELS, SIZES
from lintel.operators.aggregates import explode_named_rows
from lintel.operators.filters import (
    exclude_values,
    lenient_cast,
    quantile_trim,
    require_not_null,
)
from lintel.plans.rules import EXCLUDED_TYPES, CleaningRules
from lintel.plans.silver import (
    CleaningStats,
    CleaningStep,
    build_silver,
    fit_cleaning_stats,
    passed_step,
    get_rejected_listings,
    validate_listings,
)
from lintel.sources.tables import read_table, write_table
from lintel.workspace import resolve_output_dir

APPROXIMATE_RULES = CleaningRules(rank_error=0.01)


def silver_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast, impute and write the single-home listings whose price and size are within range.

    :class:`lintel.plans.silver.CleaningStep` defines the steps and their order. Duplicate listings
    are included in all statistics and in the output.
    """
    listings = read_table(spark, data_dir, "listings")
    path = f"{resolve_output_dir(spark, output)}/silver"
    return build_silver(listings, fit_cleaning_stats(listings), path).table


def silver_clean_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean listings using approximate quantiles (1% rank error) to save a scan.

    Returns a single row with the thresholds applied and the silver table's row count and total
    price.
    """
    listings = read_table(spark, data_dir, "listings")
    stats = fit_cleaning_stats(listings, APPROXIMATE_RULES)
    silver = build_silver(
        listings, stats, f"{resolve_output_dir(spark, output)}/silver"
    ).table
    thresholds = {"price_cut": stats.price_cut}
    for name, (q1, q3) in stats.quartiles.items():
        prefix = name.removesuffix("_number")
        thresholds |= {f"{prefix}_q1": q1, f"{prefix}_q3": q3}
    return silver.agg(
        lit(listings.count()).cast("long").alias("rows_in"),
        *[lit(value).cast("int").alias(name) for name, value in thresholds.items()],
        count("*").alias("rows_out"),
        coalesce(F.sum("price"), lit(0)).alias("price_total"),
    )


def clean_updates_with_saved_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean updates with statistics saved from the initial crawl, for consistency across batches.

    Thresholds fitted on a small batch would be unstable. Updates are deduplicated by ``update_id``.
    A row is dropped if it needs imputation and its group was absent from the initial crawl.
    """
    output = resolve_output_dir(spark, output)
    fit_cleaning_stats(read_table(spark, data_dir, "listings")).save(
        spark, f"{output}/cleaning_stats"
    )
    stats = CleaningStats.load(spark, f"{output}/cleaning_stats")
    updates = read_table(spark, data_dir, "listing_updates").dropDuplicates(
        ["update_id"]
    )
    return build_silver(
        updates, stats, f"{output}/silver_updates", keep=("update_id",)
    ).table


def silver_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each rejected listing with its raw values and the first rule it failed.

    Every raw row ends up in either the silver table or the quarantine table.
    """
    listings = read_table(spark, data_dir, "listings")
    validated_cols = [
        "property_type",
        "price",
        "city",
        "state",
        "postcode",
        *COORDINATES,
        *SIZES,
    ]
    rejects = get_rejected_listings(listings, fit_cleaning_stats(listings))
    rejects = rejects.select("property_id", "step_no", "reason", *validated_cols)
    return write_table(rejects, f"{resolve_output_dir(spark, output)}/quarantine").table


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining rows, dropped rows and mean remaining price for each cleaning step.

    The result always has nine rows: the input as step 0, followed by the eight checks.
    """
    totals_by_failed_step = (
        _load_validated_listings(spark, data_dir)
        .groupBy("failed_step")
        .agg(
            count("*").alias("rows"),
            count("price").alias("prices"),
            F.sum(col("price").cast("double")).alias("total"),
        )
    )
    step_names = {
        0: "input",
        **{step.value: step.name.lower() for step in CleaningStep},
    }
    step_metrics = {
        step_no: {
            "step_name": lit(name),
            "rows_left": F.sum(when(passed_step(step_no), col("rows"))),
            "rows_lost": F.sum(when(col("failed_step") == step_no, col("rows"))),
            "avg_price": try_divide(
                F.sum(when(passed_step(step_no), col("total"))),
                F.sum(when(passed_step(step_no), col("prices"))),
            ),
        }
        for step_no, name in step_names.items()
    }
    return totals_by_failed_step.select(
        explode_named_rows("step_no", step_metrics)
    ).fillna(0, ["rows_left", "rows_lost"])


def cleaning_effect_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings retained in each state, and how many of them have imputed values.

    Thresholds are computed nationwide, so expensive states can lose disproportionately many rows.
    """
    imputation_flags = {
        "filled_coordinates": col("latitude_filled") | col("longitude_filled"),
        "filled_bedrooms": col("bedroom_number_filled"),
        "filled_living_space": col("living_space_filled"),
        "filled_land": col("land_space_filled"),
    }
    return (
        _load_validated_listings(spark, data_dir)
        .groupBy("state")
        .agg(
            count("*").alias("raw_rows"),
            count_if(passed_step()).alias("kept_rows"),
            (count_if(passed_step()) / count("*")).alias("kept_share"),
            *[
                count_if(passed_step() & is_imputed).alias(name)
                for name, is_imputed in imputation_flags.items()
            ],
        )
    )


def plausible_price_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean asking price per state from raw listings, excluding price outliers.

    Applies only the first three cleaning steps, giving a quick estimate without imputation.
    """
    rules = CleaningRules()
    homes = exclude_values(
        read_table(spark, data_dir, "listings"), "property_type", EXCLUDED_TYPES
    )
    typed_df = lenient_cast(homes, {"price": "int"})
    trimmed_df = quantile_trim(
        typed_df, "price", rules.price_floor, rules.price_quantile
    )
    return (
        require_not_null(trimmed_df, REGION_LEVELS)
        .groupBy("state")
        .agg(count("*").alias("listing_count"), avg("price").alias("avg_price"))
    )


def _load_validated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    return validate_listings(listings, fit_cleaning_stats(listings))
