"""The model matrix: complete rows, split 80/20, with feature caps fitted on the training set."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lintel.operators.filters import drop_missing
from lintel.operators.scaling import apply_caps, learn_caps
from lintel.operators.splitting import get_test_rows, train_rows, train_test_split
from lintel.plans.features import (
    LABEL,
    NUMERIC_FEATURES,
    CategoryEncoder,
    with_size_features,
)
from lintel.sources import files
from lintel.workspace import ObservedTable, checkpoint

log = logging.getLogger(__name__)

MATRIX_COLUMNS = ("property_id", "split", "actual_price", LABEL, *NUMERIC_FEATURES)


def complete_cases(df: DataFrame) -> DataFrame:
    """Drop rows missing the price or a numeric feature, then assign ``split`` and ``fold``."""
    complete_df = drop_missing(df, [*NUMERIC_FEATURES, "price"])
    return train_test_split(complete_df, "property_id").withColumnRenamed(
        "price", "actual_price"
    )


@dataclass(frozen=True)
class ModelMatrix:
    """The training and test rows, and the feature caps applied to them."""

    table: DataFrame
    caps: dict[str, float | None]
    train_count: int

    @classmethod
    def of(cls, df: DataFrame, stored: bool = False) -> "ModelMatrix":
        """Drop incomplete rows, split the rest and cap each feature at its training quantile.

        If ``stored`` is true, checkpoint the split rows so downstream jobs do not rehash the keys.
        """
        before = ObservedTable(df, rows=count("*"))
        after = ObservedTable(
            complete_cases(before.table), rows=count("*"), train=count("fold")
        )
        # Checkpoint first, because exact quantiles take several passes.
        if stored:
            split_df = checkpoint(after.table)
            train_df = train_rows(split_df)
        else:
            split_df = complete_cases(df)
            train_df = checkpoint(train_rows(after.table).select(*NUMERIC_FEATURES))
        after_metrics = after.figures()
        row_counts = before.figures()["rows"], after_metrics["rows"]
        log.info("%d rows before and %d after dropping incomplete ones", *row_counts)
        caps = learn_caps(train_df, NUMERIC_FEATURES)
        return cls(apply_caps(split_df, caps), caps, after_metrics["train"])

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return train_rows(self.table)

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return get_test_rows(self.table)


@dataclass(frozen=True)
class Preparation:
    """The fitted preprocessing state that a model needs to score new data."""

    encoder: CategoryEncoder
    caps: dict[str, float | None]
    train_rows: int

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the model matrix's row-wise feature transformations to unlabelled rows."""
        return apply_caps(self.encoder.locate(with_size_features(df)), self.caps)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the caps, category levels and centroids alongside the model in ``model_dir``."""
        files.write_json(spark, f"{model_dir}/preparation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Preparation":
        """Load the preprocessing state written by :meth:`save`."""
        metadata = files.read_json(spark, f"{model_dir}/preparation.json")
        return cls(
            CategoryEncoder(**metadata["encoder"]),
            metadata["caps"],
            metadata["train_rows"],
        )
