"""Feature engineering jobs and preprocessing diagnostics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from lintel.functions.arithmetic import clip_upper
from lintel.operators import splitting
from lintel.operators.aggregates import explode_named_rows
from lintel.operators.encoding import MAX_LEVELS, OneHot, indicator_array, fit_levels
from lintel.operators.scaling import learn_caps, fit_scaler_stats, standardize
from lintel.plans.features import (
    LABEL,
    NUMERIC_FEATURES,
    FeatureTable,
    build_features,
    with_label,
    with_size_features,
)
from lintel.plans.gold import enrich
from lintel.plans.matrix import MATRIX_COLUMNS, ModelMatrix, complete_cases
from lintel.plans.rules import has_bedrooms
from lintel.sources import files
from lintel.sources.tables import read_table
from lintel.workspace import resolve_output_dir

CAP_RANK_ERROR = 0.001


def load_gold_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold homes without price-derived columns, to prevent target leakage."""
    return read_table(spark, data_dir, "homes").filter(has_bedrooms())


def load_labelled_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold homes with their label and numeric features."""
    return with_size_features(with_label(load_gold_homes(spark, data_dir)))


def materialize_features(
    spark: SparkSession, data_dir: str, output: str, max_levels: int = MAX_LEVELS
) -> FeatureTable:
    """Write the feature table for all homes under ``output`` and load it back."""
    gold = enrich(read_table(spark, data_dir, "homes"))
    features = build_features(gold, f"{output}/features", max_levels)
    return FeatureTable.load(spark, features.path)


def load_deduplicated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valuation requests, dropping the exact duplicates caused by retries."""
    return read_table(spark, data_dir, "valuation_requests").distinct()


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Write the feature table and return it with category indices instead of one-hot columns.

    The stored table keeps the gold columns and has one 0/1 column for each type, state and cluster.
    Types and states are indexed in code point order. Raises an error if either has more than
    ``max_levels`` distinct values.
    """
    features = materialize_features(
        spark, data_dir, resolve_output_dir(spark, output), max_levels
    )
    return features.table.select(
        "property_id",
        "price",
        LABEL,
        "latitude",
        "longitude",
        "bedroom_number",
        "bathroom_number",
        "living_space",
        "land_space_sqft",
        "living_space_log",
        "land_space_sqft_log",
        "living_space_per_bedroom",
        col("property_type").alias("type_index"),
        col("state").alias("state_index"),
        "neighborhood_cluster",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each home to the test set or one of three training folds by ``property_id``.

    About 20% are held out. All rows of a property go to the same split to prevent train/test
    leakage.
    """
    homes = read_table(spark, data_dir, "homes").select("property_id", "price")
    return splitting.train_test_split(homes, "property_id")


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete cases shared by all models, with features clipped to training set caps.

    ``actual_price`` is the price capped at the 95th percentile, and ``log_price`` is the label.
    """
    matrix = ModelMatrix.of(load_labelled_homes(spark, data_dir))
    return matrix.table.select(*MATRIX_COLUMNS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model matrix using the training set's mean and standard deviation.

    Intended for scale-sensitive models; tree models do not need it. The label is not scaled.
    """
    matrix = ModelMatrix.of(load_labelled_homes(spark, data_dir))
    scaled_df = standardize(
        matrix.table, fit_scaler_stats(matrix.train, NUMERIC_FEATURES)
    )
    return scaled_df.select("property_id", "split", *NUMERIC_FEATURES)


def approx_feature_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature caps with a single-pass sketch and count the rows above them per split."""
    complete_df = complete_cases(with_size_features(load_gold_homes(spark, data_dir)))
    caps = learn_caps(
        splitting.train_rows(complete_df), NUMERIC_FEATURES, rank_error=CAP_RANK_ERROR
    )
    is_train = col("split") == "train"
    cap_metrics = {
        name: {
            "train_rows": count_if(is_train),
            "cap": lit(cap).cast("double"),
            "train_capped": count_if(is_train & (col(name) > lit(cap))),
            "test_capped": count_if(~is_train & (col(name) > lit(cap))),
        }
        for name, cap in caps.items()
    }
    return complete_df.select(explode_named_rows("feature", cap_metrics))


def price_cap_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how capping the label affects prices in each state.

    Accuracy is measured against the capped price, so it is overstated in states where many homes
    exceed the cap.
    """
    homes = load_gold_homes(spark, data_dir)
    price = col("price")
    cap = learn_caps(homes, ["price"])["price"]
    return homes.groupBy("state").agg(
        lit(cap).cast("double").alias("price_cap"),
        count("*").alias("home_count"),
        count_if(price > lit(cap)).alias("capped_count"),
        avg(price).alias("avg_price"),
        clip_upper(avg(clip_upper(price, cap)), cap).alias("avg_capped_price"),
    )


def one_hot_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """One-hot encode requests using saved type and state levels fitted on the homes table.

    The arrays have a fixed length, and null or unseen values encode as all zeros. Raises an error
    if there are more than ``max_levels`` types or states.
    """
    path = f"{resolve_output_dir(spark, output)}/levels.json"
    output_cols = {"property_type": "type_indicators", "state": "state_indicators"}
    homes = read_table(spark, data_dir, "homes")
    files.write_json(spark, path, fit_levels(homes, list(output_cols), max_levels))
    requests = load_deduplicated_requests(spark, data_dir)
    for column, levels in files.read_json(spark, path).items():
        indicators = indicator_array(col(column), len(levels))
        requests = (
            OneHot(column, levels)
            .locate(requests)
            .withColumn(output_cols[column], indicators)
        )
    return requests.select("request_id", *output_cols.values())


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request drift from the training set: null counts, values above caps and mean shift.

    ``mean_shift`` is measured in training standard deviations. A large shift indicates that the
    model is receiving out-of-distribution requests.
    """
    matrix = ModelMatrix.of(with_size_features(load_gold_homes(spark, data_dir)))
    scaler_stats = fit_scaler_stats(matrix.train, NUMERIC_FEATURES)

    def build_drift_metrics(name: str) -> dict[str, Column]:
        train_stats = (matrix.caps[name], *scaler_stats[name])
        cap, mean, stddev = (lit(stat).cast("double") for stat in train_stats)
        value = col(name)
        request_mean = avg(clip_upper(value, matrix.caps[name]))
        return {
            "cap": cap,
            "train_mean": mean,
            "train_deviation": stddev,
            "missing_count": count_if(value.isNull()),
            "value_count": count(value),
            "above_cap": count_if(value > cap),
            "request_mean": request_mean,
            "mean_shift": try_divide(request_mean - mean, stddev),
        }

    requests = with_size_features(load_deduplicated_requests(spark, data_dir))
    drift_metrics = {name: build_drift_metrics(name) for name in NUMERIC_FEATURES}
    return requests.select(explode_named_rows("feature", drift_metrics))
