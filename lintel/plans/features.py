"""Features: gold rows with a capped log price, log areas, location clusters and one-hot columns."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, log1p, try_divide

from lintel.functions.arithmetic import clip_lower, replace_value
from lintel.layouts import COORDINATES
from lintel.models.inputs import FeatureSpec
from lintel.operators.clustering import centroid_array, fit_centroids, with_cluster
from lintel.operators.encoding import MAX_LEVELS, OneHot, fit_levels
from lintel.operators.scaling import apply_caps, learn_caps
from lintel.plans.rules import normalized_land_sqft
from lintel.sources import files
from lintel.sources.tables import StoredTable, write_table
from lintel.workspace import checkpoint, run_jobs_concurrently

LABEL = "log_price"
CLUSTER = "neighborhood_cluster"

# The gold ratios and averages derive from the price, so they are excluded to avoid target leakage.
NUMERIC_FEATURES = (
    "bathroom_number",
    "living_space_log",
    "land_space_sqft_log",
    "latitude",
    "longitude",
    "living_space_per_bedroom",
    "bedroom_number",
)

LOCATION_CLUSTERS = 10

# Maximum distance between a centroid and the mean of its cluster, in degrees (a few kilometres).
CENTROID_TOLERANCE = 0.05

_ENCODER_FILE = "_encoder.json"


def with_size_features(df: DataFrame) -> DataFrame:
    """Add the area features, clipping negative areas to 0 and treating zero bedrooms as one."""
    normalized_df = df.withColumns(
        {
            "bedroom_number": replace_value(col("bedroom_number"), 0, 1),
            "living_space": clip_lower(col("living_space"), 0),
            "land_space_sqft": normalized_land_sqft(),
        }
    )
    return normalized_df.withColumns(
        {
            "living_space_log": log1p("living_space"),
            "land_space_sqft_log": log1p("land_space_sqft"),
            "living_space_per_bedroom": try_divide("living_space", "bedroom_number"),
        }
    )


def with_label(
    df: DataFrame, caps: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Cap ``price``, by default at its 95th percentile, and add its logarithm as the label."""
    capped_df = apply_caps(df, caps or learn_caps(df, ["price"]))
    return capped_df.withColumn(LABEL, log1p("price"))


@dataclass(frozen=True)
class CategoryEncoder:
    """Fitted centroids and category levels for one-hot encoding location and property type."""

    centres: list[list[float]]
    property_types: list[str]
    states: list[str]

    @classmethod
    def fit(cls, df: DataFrame, max_levels: int = MAX_LEVELS) -> "CategoryEncoder":
        """Cluster the coordinates and collect up to ``max_levels`` property types and states."""
        levels = fit_levels(df, ["property_type", "state"], max_levels)
        fitted = fit_centroids(df, COORDINATES, [LOCATION_CLUSTERS], CENTROID_TOLERANCE)
        centroids = [
            list(row) for row in fitted.table.select(inline("centres")).collect()
        ]
        return cls(centroids, levels["property_type"], levels["state"])

    @property
    def groups(self) -> list[OneHot]:
        """The one-hot encodings for property type, state and location cluster."""
        return [
            OneHot("property_type", self.property_types),
            OneHot("state", self.states),
            OneHot(CLUSTER, range(len(self.centres)), prefix="cluster"),
        ]

    @property
    def inputs(self) -> FeatureSpec:
        """The numeric and categorical features used by the models."""
        return FeatureSpec(
            NUMERIC_FEATURES, {group.column: len(group.levels) for group in self.groups}
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Replace property type and state with category indices, and assign the nearest cluster."""
        type_group, state_group, _ = self.groups
        indexed_df = state_group.locate(type_group.locate(df))
        return with_cluster(
            indexed_df, COORDINATES, centroid_array(self.centres), CLUSTER
        )


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame of features and labels, with the fitted encoder for transforming new data."""

    table: DataFrame
    encoder: CategoryEncoder

    @classmethod
    def derive(cls, gold_df: DataFrame, max_levels: int = MAX_LEVELS) -> "FeatureTable":
        """Add the label and features to gold rows, keeping their other columns.

        All statistics read one checkpointed projection to avoid recomputing ``gold_df`` for each.
        Raises ``ValueError`` if there are more than ``max_levels`` property types or states.
        """
        projected_df = checkpoint(
            gold_df.select("price", "property_type", "state", *COORDINATES)
        )
        caps, encoder = run_jobs_concurrently(
            gold_df.sparkSession,
            [
                partial(learn_caps, projected_df, ["price"]),
                partial(CategoryEncoder.fit, projected_df, max_levels),
            ],
        )
        return cls(
            encoder.locate(with_size_features(with_label(gold_df, caps))), encoder
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTable":
        """Load the table and encoder written by :func:`build_features`."""
        encoder = CategoryEncoder(**files.read_json(spark, f"{path}/{_ENCODER_FILE}"))
        df = spark.read.parquet(path)
        for group in encoder.groups:
            df = group.fold(df)
        return cls(df, encoder)


def build_features(
    gold_df: DataFrame, path: str, max_levels: int = MAX_LEVELS
) -> StoredTable:
    """Overwrite the feature table, with categories one-hot encoded, and save its encoder."""
    features = FeatureTable.derive(gold_df, max_levels)
    df = features.table
    for group in features.encoder.groups:
        df = group.expand(df)
    stored_table = write_table(df, path)
    files.write_json(
        gold_df.sparkSession, f"{path}/{_ENCODER_FILE}", asdict(features.encoder)
    )
    stored_table.report()
    return stored_table
