"""Specification of a model's feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeatureSpec:
    """Numeric columns, and categorical columns with their cardinalities.

    A categorical column holds the row's category index, or -1 for none, and represents one
    indicator per category. One-hot encoding is deferred until a model needs it to keep rows narrow.
    """

    numeric: Sequence[str]
    categories: dict[str, int]

    @property
    def columns(self) -> list[str]:
        """The numeric column names, followed by the categorical ones."""
        return [*self.numeric, *self.categories]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble numeric and one-hot columns into ``features``. Numeric nulls become NaN."""
        ohe_cols = {
            name: f"{name}_indicators" for name, size in self.categories.items() if size
        }
        # Put the cardinality in the column metadata so fitting the encoder does not scan the data.
        for name in ohe_cols:
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": self.categories[name]}
            }
            df = df.withMetadata(name, metadata)
        if ohe_cols:
            encoder = OneHotEncoder(
                inputCols=list(ohe_cols),
                outputCols=list(ohe_cols.values()),
                handleInvalid="keep",
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *ohe_cols.values()],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(df).drop(*ohe_cols.values())
