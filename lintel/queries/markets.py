"""Gold table enrichment and regional market analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, log1p, try_divide, when

from lintel.models.linear import fit_lines
from lintel.operators.lookup import lookup_join
from lintel.operators.quantiles import approximate_quantile, group_quantiles
from lintel.operators.ranking import first_per_group, top_per_group
from lintel.plans import gold
from lintel.plans.rules import land_square_feet
from lintel.sources.tables import read_table, write_table
from lintel.workspace import resolve_output_dir

MEDIAN_RANK_ERROR = 0.0001
UNDERPRICED_HOMES_PER_STATE = 10


def gold_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gold table: homes with unit prices and mean prices by postcode, city and state.

    Homes without bedrooms are included in the means but excluded from the output, because their
    price per bedroom is undefined.
    """
    homes = read_table(spark, data_dir, "homes")
    return gold.build_gold(homes, f"{resolve_output_dir(spark, output)}/gold").table


def gold_publish_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gold table partitioned by state, then read it back and summarise each state.

    Queries on one state benefit from partition pruning. Republishing removes stale partitions.
    """
    path = f"{resolve_output_dir(spark, output)}/gold_by_state"
    published = gold.publish_by_state(read_table(spark, data_dir, "homes"), path).table
    return published.groupBy("state").agg(
        count("*").alias("row_count"),
        count_distinct("postcode").alias("postcode_count"),
        F.sum("price").alias("price_total"),
        F.max("avg_price_by_state").alias("avg_price_by_state"),
    )


def regional_price_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mean price per postcode, city name and state to a single lookup table."""
    averages = gold.regional_averages(read_table(spark, data_dir, "homes"))
    return write_table(
        averages, f"{resolve_output_dir(spark, output)}/regional_averages"
    ).table


def pooled_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled and per-state average prices for city names that occur in multiple states.

    The gold table averages by city name alone; a ``pooled_ratio`` far from 1 shows where that
    average is misleading.
    """
    homes = read_table(spark, data_dir, "homes").filter(col("city").isNotNull())
    city_state_totals = homes.groupBy("city", "state").agg(
        count("*").alias("home_count"),
        F.sum(col("price").cast("double")).alias("total"),
    )
    pooled_stats = city_state_totals.groupBy("city").agg(
        count("state").cast("int").alias("state_count"),
        (F.sum("total") / F.sum("home_count")).alias("pooled_avg_price"),
    )
    return (
        city_state_totals.join(pooled_stats.filter(col("state_count") > 1), "city")
        .withColumn("avg_price", col("total") / col("home_count"))
        .select(
            "city",
            "state",
            "state_count",
            "home_count",
            "avg_price",
            "pooled_avg_price",
        )
        .withColumn("pooled_ratio", try_divide("pooled_avg_price", "avg_price"))
    )


def unit_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per sqft, bedroom and land sqft by state and property type.

    Each median is exact, and uses only the homes where its denominator is non-null and positive.
    """
    group_keys = ["state", "property_type"]
    divisors = {
        "price_per_sqft": col("living_space"),
        "price_per_bedroom": col("bedroom_number"),
        "price_per_land_sqft": land_square_feet(unknown_unit=None),
    }
    homes = read_table(spark, data_dir, "homes").withColumns(
        {
            name: when(size > 0, try_divide("price", size))
            for name, size in divisors.items()
        }
    )
    medians = group_quantiles(
        homes, group_keys, {f"median_{name}": (name, 0.5) for name in divisors}
    )
    counts = homes.groupBy(*group_keys).agg(count("*").alias("home_count"))
    return counts.join(medians, group_keys, "left")


def approx_land_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of the gold table's price per land unit by property type in one pass."""
    land_unit_price = gold.unit_prices()["price_per_land_space_unit"]
    return (
        read_table(spark, data_dir, "homes")
        .groupBy("property_type")
        .agg(
            count("*").alias("home_count"),
            approximate_quantile(land_unit_price, 0.5, MEDIAN_RANK_ERROR).alias(
                "median_land_price"
            ),
        )
    )


def underpriced_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ten properties with the lowest price per sqft relative to their postcode.

    The postcode baseline is total price divided by total living space. Properties with multiple
    listings are deduplicated before ranking, keeping the row with the lowest price ratio.
    """
    homes = read_table(spark, data_dir, "homes").filter(col("living_space") > 0)
    baseline = F.sum(col("price").cast("double")) / F.sum(
        col("living_space").cast("double")
    )
    postcode_baselines = homes.groupBy("postcode").agg(
        baseline.alias("postcode_price_per_sqft")
    )
    output_columns = [
        "property_id",
        "postcode",
        "price_per_sqft",
        "postcode_price_per_sqft",
        "price_ratio",
    ]
    price_ratios = (
        lookup_join(homes, postcode_baselines, ["postcode"])
        .withColumn("price_per_sqft", try_divide("price", "living_space"))
        .withColumn(
            "price_ratio", try_divide("price_per_sqft", "postcode_price_per_sqft")
        )
        .select("state", *output_columns)
    )
    deduplicated = first_per_group(
        price_ratios, ["state", "property_id"], ["price_ratio", "postcode"]
    )
    ranked = top_per_group(
        deduplicated,
        ["state"],
        ["price_ratio", "property_id"],
        UNDERPRICED_HOMES_PER_STATE,
    )
    return ranked.select("state", "place", *output_columns)


def city_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log price on log living space for each city.

    The slope is an elasticity: 0.8 means that 1% more space costs 0.8% more. The fit is undefined
    for a city with only one distinct living space value.
    """
    homes = read_table(spark, data_dir, "homes").filter(col("living_space") > 0)
    regressions = fit_lines(
        homes, ["state", "city"], x=log1p("living_space"), y=log1p("price")
    )
    return regressions.withColumnRenamed("row_count", "home_count")
