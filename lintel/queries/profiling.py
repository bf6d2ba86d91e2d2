"""Profile the raw listings to inform the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from lintel.layouts import MEASURE_TYPES, SIZES
from lintel.operators import profile, quantiles
from lintel.operators.aggregates import explode_named_rows
from lintel.operators.filters import lenient_cast
from lintel.sources.tables import read_table, write_table
from lintel.workspace import resolve_output_dir, create_summary_df

PROFILED_TABLES = ("listings", "homes")
QUANTILE_COLUMNS = ("price", *SIZES)
PERCENTILES = (25, 50, 75, 95)
RANK_ERROR = 0.01


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast listing measures to numeric types; invalid values become null and all rows are kept."""
    listings = read_table(spark, data_dir, "listings")
    return lenient_cast(listings, MEASURE_TYPES).select("property_id", *MEASURE_TYPES)


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each measure column that casting would set to null or truncate.

    Lenient casts never raise, so this profile is where changes to the portal's formats show up.
    """
    return profile.cast_profile(read_table(spark, data_dir, "listings"), MEASURE_TYPES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and null statistics of each column in the raw and typed tables.

    Only SQL nulls are counted; NaN, blank strings and placeholders such as 'NA' are not.
    """
    raw_profile, typed_profile = (
        profile.null_profile(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
    return raw_profile.union(typed_profile).drop("nullable")


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the listings without columns that are over 25% null, and report which were kept."""
    dense_listings, null_ratios = profile.drop_sparse_columns(
        read_table(spark, data_dir, "listings")
    )
    written = write_table(
        dense_listings, f"{resolve_output_dir(spark, output)}/dense_listings"
    ).table
    positions = {
        name: position for position, name in enumerate(written.columns, start=1)
    }
    return create_summary_df(
        spark,
        [
            (name, ratio, name in positions, positions.get(name))
            for name, ratio in null_ratios.items()
        ],
        "column_name string, null_share double, kept boolean, new_column_no int",
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish identifiers from categoricals."""
    return profile.distinct_profile(read_table(spark, data_dir, "listings"))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and 95th percentile of the price and size columns.

    Cleaning thresholds use discrete (observed) quantiles and feature caps use interpolated ones,
    so both are reported.
    """
    quantiles_by_column = quantiles.exact_quantiles(
        typed_listings(spark, data_dir),
        QUANTILE_COLUMNS,
        [percent / 100 for percent in PERCENTILES],
    )
    rows = [
        (
            name,
            percent,
            q.count,
            q.observed[percent / 100],
            q.interpolated[percent / 100],
        )
        for name, q in quantiles_by_column.items()
        for percent in PERCENTILES
    ]
    return create_summary_df(
        spark,
        rows,
        "column_name string, percent int, value_count long, observed double, interpolated double",
    ).withColumn("observed", col("observed").cast("int"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of price and sizes in one pass (1% rank error)."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    sketches = {
        name: {
            "value_count": count(name),
            "estimates": quantiles.approximate_quantile(
                col(name), probabilities, RANK_ERROR
            ),
        }
        for name in QUANTILE_COLUMNS
    }
    estimates = {
        percent: {"estimate": get("estimates", i)}
        for i, percent in enumerate(PERCENTILES)
    }
    return (
        typed_listings(spark, data_dir)
        .select(explode_named_rows("column_name", sketches))
        .select("*", explode_named_rows("percent", estimates))
        .select("column_name", "percent", "value_count", "estimate")
    )
