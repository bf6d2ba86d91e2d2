"""Deterministic train/test split and fold assignment based on a hash of the row key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, conv, lit, md5, substring, when

TEST_FRACTION = 0.2
NUM_FOLDS = 3
SEED = 42

_HASH_RANGE = 2**32


def key_hash(key: Column, seed: int = SEED) -> Column:
    """Return the first 32 bits of the MD5 of ``<seed>:<key>``, treating null as an empty string."""
    seeded_key = concat(lit(f"{seed}:"), coalesce(key.cast("string"), lit("")))
    return conv(substring(md5(seeded_key), 1, 8), 16, 10).cast("long")


def train_test_split(
    df: DataFrame, key_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a cross-validation ``fold``.

    Both depend only on the key. Unlike ``randomSplit``, this keeps rows with the same key in the
    same split, regardless of partitioning or which other rows are present.
    """
    hash_value = key_hash(col(key_col), seed)
    is_train = hash_value >= test_fraction * _HASH_RANGE
    return df.withColumns(
        {
            "split": when(is_train, "train").otherwise("test"),
            "fold": when(is_train, hash_value % NUM_FOLDS).cast("int"),
        }
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == "train")


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == "test")
