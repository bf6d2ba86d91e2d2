"""Silver: typed single-home listings, with missing values imputed and invalid rows removed.

Cleaning has two phases. :func:`fit_cleaning_stats` computes a crawl's price cutoff, three tables of
group means and the size quartiles, each over the rows that reach its step.
:func:`validate_listings` applies those statistics row by row and flags each row's first failed
step. The silver table, the quarantine and the cleaning reports all derive from the same validation,
so they stay consistent, and later batches can be cleaned with saved statistics.
"""

import logging
from dataclasses import asdict, dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, element_at, lit, when

from lintel.functions.parsing import whole_number
from lintel.layouts import (
    COORDINATES,
    MEASURE_TYPES,
    REGION_LEVELS,
    ROOM_COUNTS,
    SILVER_COLUMNS,
    SIZES,
    UNUSED_COLUMNS,
)
from lintel.operators.filters import (
    QUARTILES,
    within_iqr_bounds,
    lenient_cast,
    all_not_null,
)
from lintel.operators.imputation import impute_from_lookup, fit_group_means
from lintel.operators.lookup import Lookup
from lintel.operators.quantiles import exact_quantiles, discrete_quantiles
from lintel.plans.rules import CleaningRules, is_single_home, with_land_defaults
from lintel.sources import files
from lintel.sources.tables import StoredTable, write_table
from lintel.workspace import ObservedTable, checkpoint

log = logging.getLogger(__name__)

_MEAN_TABLES = ("coordinates", "bedrooms", "living_space")


class CleaningStep(IntEnum):
    """The checks that a listing must pass, in order."""

    TYPE = 1
    PRICE = 2
    LOCATION = 3
    COORDINATES = 4
    ROOMS = 5
    LIVING_SPACE = 6
    POSTCODE = 7
    OUTLIERS = 8


@dataclass(frozen=True)
class CleaningStats:
    """Cleaning thresholds and imputation lookup tables fitted on a crawl."""

    rules: CleaningRules
    price_cut: float | None
    quartiles: dict[str, list[float | None]]
    coordinates: Lookup
    bedrooms: Lookup
    living_space: Lookup

    def save(self, spark: SparkSession, stats_dir: str) -> None:
        """Save the group means as Parquet tables and the thresholds as JSON."""
        metadata = {
            "rules": asdict(self.rules),
            "price_cut": self.price_cut,
            "quartiles": self.quartiles,
        }
        for name in _MEAN_TABLES:
            means = getattr(self, name)
            write_table(means.table, f"{stats_dir}/{name}")
            metadata[name] = {"keys": list(means.keys), "size_bytes": means.size_bytes}
        files.write_json(spark, f"{stats_dir}/stats.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, stats_dir: str) -> "CleaningStats":
        """Load the statistics written by :meth:`save`."""
        metadata = files.read_json(spark, f"{stats_dir}/stats.json")
        means = {
            name: Lookup(spark.read.parquet(f"{stats_dir}/{name}"), **metadata[name])
            for name in _MEAN_TABLES
        }
        return cls(
            CleaningRules(**metadata["rules"]),
            metadata["price_cut"],
            metadata["quartiles"],
            **means,
        )


def passed_step(step: int = CleaningStep.OUTLIERS) -> Column:
    """Return a predicate for rows that passed every check through ``step``, by default the last."""
    return col("failed_step").isNull() | (col("failed_step") > int(step))


def fit_cleaning_stats(
    raw_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> CleaningStats:
    """Fit statistics for :func:`validate_listings`, parsing once into a checkpointed projection."""
    stats_cols = ["property_type", "price", *REGION_LEVELS, *COORDINATES, *SIZES]
    homes_df = _parse_listings(raw_df.filter(is_single_home()))
    typed_df = checkpoint(
        homes_df.select(*stats_cols, "has_postcode_number", "failed_step")
    )
    probabilities = [rules.price_quantile]
    (max_price,) = discrete_quantiles(
        typed_df, ["price"], probabilities, rules.rank_error
    )["price"]
    checked_df = _check_type_price_location(typed_df, rules, max_price)
    coordinate_means = fit_group_means(
        checked_df.filter(passed_step()), COORDINATES, ["postcode"]
    )

    # The remaining steps use only the low-cardinality size columns. Pre-aggregate counts per
    # combination in one scan and derive the other statistics from them, instead of three scans.
    sizes_df = checkpoint(
        _fill_coordinates(checked_df, coordinate_means)
        .filter(passed_step())
        .groupBy(*SIZES, "has_postcode_number", "failed_step")
        .count()
    )
    bedroom_means = fit_group_means(
        sizes_df, ["bedroom_number"], ["living_space"], rounded=True, weight="count"
    )
    sizes_df = _fill_bedrooms(sizes_df, bedroom_means).filter(passed_step())
    living_space_means = fit_group_means(
        sizes_df, ["living_space"], ROOM_COUNTS, weight="count"
    )
    sizes_df = _truncate_sizes(_fill_living_space(sizes_df, living_space_means)).filter(
        passed_step()
    )
    quantiles = exact_quantiles(sizes_df, SIZES, QUARTILES, weight="count")
    quartiles = {
        name: [quantiles[name].observed[p] for p in QUARTILES] for name in SIZES
    }
    return CleaningStats(
        rules, max_price, quartiles, coordinate_means, bedroom_means, living_space_means
    )


def validate_listings(raw_df: DataFrame, stats: CleaningStats) -> DataFrame:
    """Cast and impute every row, flagging its first failed :class:`CleaningStep` in ``failed_step``.

    Imputed values are flagged in ``<column>_filled``, and columns outside the listing schema pass
    through. Each row's result depends only on that row and ``stats``.
    """
    df = _check_type_price_location(
        _parse_listings(raw_df), stats.rules, stats.price_cut
    )
    df = _fill_coordinates(df, stats.coordinates)
    df = _fill_bedrooms(df, stats.bedrooms)
    df = _truncate_sizes(_fill_living_space(df, stats.living_space))
    df = _flag_first_failure(
        df,
        {
            CleaningStep.OUTLIERS: within_iqr_bounds(
                stats.quartiles, stats.rules.fence_width
            )
        },
    )
    df = df.withColumns(
        {
            "postcode": col("postcode_number"),
            "land_space_filled": col("land_space").isNull(),
        }
    )
    return with_land_defaults(df).drop("postcode_number", "has_postcode_number")


def build_silver(
    raw_df: DataFrame, stats: CleaningStats, path: str, keep: tuple[str, ...] = ()
) -> StoredTable:
    """Overwrite the silver table with rows that pass every step, placing ``keep`` columns first."""
    validated = ObservedTable(
        validate_listings(raw_df, stats),
        read=count("*"),
        homes=count_if(passed_step(CleaningStep.TYPE)),
    )
    stored_table = write_table(
        validated.table.filter(passed_step()).select(*keep, *SILVER_COLUMNS), path
    )
    log.info(
        "read %(read)d listings, %(homes)d of them single homes", validated.figures()
    )
    stored_table.report()
    return stored_table


def get_rejected_listings(raw_df: DataFrame, stats: CleaningStats) -> DataFrame:
    """Return the raw rows that fail validation, with the failed ``step_no`` and ``reason``."""
    raw_cols = {f"raw_{name}": name for name in raw_df.columns}
    validated_df = validate_listings(
        raw_df.withColumns({alias: col(raw_cols[alias]) for alias in raw_cols}), stats
    )
    reason = element_at(
        lit([step.name.lower() for step in CleaningStep]), col("failed_step")
    )
    return (
        validated_df.filter(~passed_step())
        .select(col("failed_step").alias("step_no"), reason.alias("reason"), *raw_cols)
        .withColumnsRenamed(raw_cols)
    )


def _flag_first_failure(df: DataFrame, checks: dict[CleaningStep, Column]) -> DataFrame:
    """Set ``failed_step`` to the first check that is false or null, unless it is already set."""
    failures = [
        when(check, None).otherwise(step.value) for step, check in checks.items()
    ]
    return df.withColumn("failed_step", coalesce("failed_step", *failures))


def _parse_listings(raw_df: DataFrame) -> DataFrame:
    # Keep the postcode as a string for now: coordinate imputation groups by its exact text.
    # Keep sizes as doubles until they have been used as grouping keys.
    dtypes = {
        name: dtype for name, dtype in MEASURE_TYPES.items() if name != "postcode"
    }
    typed_df = lenient_cast(
        raw_df.drop(*UNUSED_COLUMNS), dtypes | dict.fromkeys(SIZES, "double")
    )
    return typed_df.withColumns(
        {
            "postcode_number": whole_number(col("postcode")),
            "failed_step": lit(None).cast("int"),
        }
    ).withColumn("has_postcode_number", col("postcode_number").isNotNull())


def _check_type_price_location(
    df: DataFrame, rules: CleaningRules, max_price: float | None
) -> DataFrame:
    checks = {
        CleaningStep.TYPE: is_single_home(),
        CleaningStep.PRICE: col("price").between(rules.price_floor, lit(max_price)),
        CleaningStep.LOCATION: all_not_null(REGION_LEVELS),
    }
    return _flag_first_failure(df, checks)


def _fill_coordinates(df: DataFrame, means: Lookup) -> DataFrame:
    return _flag_first_failure(
        impute_from_lookup(df, means),
        {CleaningStep.COORDINATES: all_not_null(COORDINATES)},
    )


def _fill_bedrooms(df: DataFrame, means: Lookup) -> DataFrame:
    return _flag_first_failure(
        impute_from_lookup(df, means), {CleaningStep.ROOMS: all_not_null(ROOM_COUNTS)}
    )


def _fill_living_space(df: DataFrame, means: Lookup) -> DataFrame:
    return _flag_first_failure(
        impute_from_lookup(df, means),
        {CleaningStep.LIVING_SPACE: all_not_null(["living_space"])},
    )


def _truncate_sizes(df: DataFrame) -> DataFrame:
    truncated_df = df.withColumns({name: col(name).try_cast("int") for name in SIZES})
    return _flag_first_failure(
        truncated_df, {CleaningStep.POSTCODE: col("has_postcode_number")}
    )
