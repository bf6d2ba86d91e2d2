"""Valuation explanations, prediction intervals, comparable homes and model retraining."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    expm1,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from lintel.functions.arithmetic import clip_lower, clip_upper
from lintel.layouts import LISTING_COLUMNS
from lintel.models.boosting import fit_with_folds
from lintel.operators.lookup import lookup_join
from lintel.operators.nearest import find_nearest_points
from lintel.operators.quantiles import discrete_quantiles
from lintel.operators.ranking import first_per_group
from lintel.plans.features import LABEL
from lintel.plans.promotion import evaluate_challenger
from lintel.plans.rules import has_bedrooms
from lintel.plans.silver import build_silver, fit_cleaning_stats
from lintel.plans.training import Trainer, TrainingSettings
from lintel.plans.valuation import SERVING, Valuer
from lintel.queries.deliveries import build_merged_listings
from lintel.queries.features import load_deduplicated_requests
from lintel.queries.training import FULL_SIZE, trainer_for
from lintel.sources.tables import read_table
from lintel.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_dir,
    create_summary_df,
)

log = logging.getLogger(__name__)

NUM_COMPARABLES = 5
INTERVAL_QUANTILES = (0.05, 0.95)


def comparable_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each request at the median price per square foot of the five nearest homes of its type.

    Distance is measured in raw degrees with no maximum radius, and ties go to the lower id. Each
    property is deduplicated to its cheapest row with a positive living space. Requests without
    coordinates or a property type have no comparables; those without a living space get no estimate.
    """
    search_cols = {
        "kind": col("property_type"),
        "x": col("latitude"),
        "y": col("longitude"),
    }
    homes = read_table(spark, data_dir, "homes").filter(col("living_space") > 0)
    order_by = ["price", "living_space", "latitude", "longitude", "property_type"]
    item = struct(
        "property_id", (col("price") / col("living_space")).alias("unit_price")
    )
    points = first_per_group(homes, ["property_id"], order_by).withColumns(
        search_cols | {"item": item}
    )

    requests = load_deduplicated_requests(spark, data_dir).withColumns(search_cols)
    requests = checkpoint(requests.select("request_id", "living_space", *search_cols))
    neighbors = find_nearest_points(
        requests, points.select(*search_cols, "item"), NUM_COMPARABLES
    )

    unit_prices = sort_array("nearest.item.unit_price")
    median = get(unit_prices, ((size(unit_prices) - 1) / 2).cast("int"))
    can_estimate = (median > 0) & (col("living_space") > 0)
    return lookup_join(requests, neighbors, list(search_cols)).select(
        "request_id",
        coalesce("nearest.item.property_id", array()).alias("comparable_ids"),
        sqrt(array_max("nearest.squared_distance")).alias("radius_degrees"),
        median.alias("price_per_sqft"),
        when(can_estimate, median * col("living_space")).alias("estimated_price"),
    )


def explain_valuations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = FULL_SIZE,
) -> DataFrame:
    """Decompose each predicted log price into the mean prediction and feature contributions.

    Returns ten rows for each request that histogram boosting can score, and none for the others.
    """
    trainer = trainer_for(spark, data_dir, output, settings)
    trainer.hist_boosting()
    return Valuer.load(spark, trainer.folder).explain(
        load_deduplicated_requests(spark, data_dir)
    )


def price_intervals(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = FULL_SIZE
) -> DataFrame:
    """Return a 90% prediction interval per held-out home and whether it covers the actual price.

    The bounds are the estimate plus the 5th and 95th percentiles of the out-of-fold residuals,
    clipped to the range of training prices. They are null if there are no training rows.
    """
    trainer = trainer_for(spark, data_dir, None, settings)
    if trainer.preparation.train_rows:
        with_bounds = _with_prediction_intervals(trainer)
    else:
        null_bounds = dict.fromkeys(
            ["low_price", "high_price"], lit(None).cast("double")
        )
        with_bounds = trainer.matrix.test.withColumns(null_bounds)
    low = col("low_price")
    high = col("high_price")
    covered = col("actual_price").between(low, high).alias("covered")
    intervals, metrics = checkpoint_with_metrics(
        with_bounds.select("property_id", "actual_price", low, high, covered),
        share=avg(col("covered").cast("int")),
    )
    log.info("share of held-out prices within their range: %s", metrics["share"])
    return intervals


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = FULL_SIZE,
) -> DataFrame:
    """Train a challenger on the current listings and promote it if it beats the serving model.

    The initial serving model is trained on ``homes``. The listings are merged, cleaned and
    preprocessed again, and both models are evaluated on the resulting test split. The better model
    is stored in ``output`` under the name ``serving`` for later valuations.
    """
    output = resolve_output_dir(spark, output)
    if not Valuer.is_saved(spark, f"{output}/models", SERVING):
        initial_trainer = trainer_for(spark, data_dir, output, settings)
        if initial_trainer.preparation.train_rows:
            initial_trainer.hist_boosting(SERVING)
    listings = (
        build_merged_listings(spark, data_dir, output).read().select(*LISTING_COLUMNS)
    )
    silver = build_silver(
        listings, fit_cleaning_stats(listings), f"{output}/silver"
    ).table
    return create_summary_df(
        spark,
        evaluate_challenger(
            silver.filter(has_bedrooms()), f"{output}/models", settings
        ),
        "model string, train_rows long, test_rows long, rmse double, r2 double, is_serving boolean",
    )


def _with_prediction_intervals(trainer: Trainer) -> DataFrame:
    train = trainer.matrix.train
    model, fold_models = fit_with_folds(
        train, trainer.inputs, LABEL, trainer.settings.hist_boosting
    )
    out_of_fold = [
        fold_model.estimate(train.filter(col("fold") == fold), "estimate")
        for fold, fold_model in fold_models.items()
    ]
    # A single fold gives no out-of-fold predictions, so fall back to in-sample residuals.
    predictions = reduce(
        DataFrame.unionByName, out_of_fold or [model.estimate(train, "estimate")]
    )
    residuals, price_range = checkpoint_with_metrics(
        predictions.select(
            "actual_price", (col(LABEL) - col("estimate")).alias("error")
        ),
        lowest=F.min("actual_price"),
        highest=F.max("actual_price"),
    )

    def to_price_bound(residual: float) -> Column:
        bound = expm1(col("estimate") + residual)
        return clip_upper(
            clip_lower(bound, price_range["lowest"]), price_range["highest"]
        )

    low, high = discrete_quantiles(residuals, ["error"], INTERVAL_QUANTILES)["error"]
    test = model.estimate(trainer.matrix.test, "estimate")
    return test.withColumns(
        {"low_price": to_price_bound(low), "high_price": to_price_bound(high)}
    )
