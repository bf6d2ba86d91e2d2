"""Profile a DataFrame's shape, schema, null counts, cardinality and lossy casts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lintel.functions.parsing import number
from lintel.layouts import quoted
from lintel.operators.aggregates import explode_named_rows

MAX_NULL_FRACTION = 0.25
DISTINCT_COUNT_RSD = 0.01


def require_non_empty(df: DataFrame, description: str = "the table") -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it has no rows."""
    if df.isEmpty():
        raise ValueError(f"{description} has no data rows")
    return df


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def null_profile(df: DataFrame) -> DataFrame:
    """Report each column's position, data type and null count in one pass.

    NaN and blank strings count as non-null.
    """
    column_stats = {
        field.name: {
            "column_no": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "nullable": lit(field.nullable),
            "value_count": count(quoted(field.name)),
        }
        for position, field in enumerate(df.schema, start=1)
    }
    return (
        df.select(
            explode_named_rows("column_name", column_stats),
            count("*").alias("row_count"),
        )
        .withColumn("null_count", col("row_count") - col("value_count"))
        .withColumn("null_share", try_divide("null_count", "row_count"))
        .drop("value_count")
    )


def drop_sparse_columns(
    df: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> tuple[DataFrame, dict[str, float]]:
    """Drop columns above ``max_null_fraction``; also return every input column's null fraction."""
    profile_df = null_profile(df).select("column_name", "null_share").fillna(0.0)
    null_fractions = dict(profile_df.collect())
    dense_cols = [
        quoted(name) for name in df.columns if null_fractions[name] <= max_null_fraction
    ]
    return df.select(*dense_cols), null_fractions


def distinct_profile(df: DataFrame) -> DataFrame:
    """Report each column's exact non-null count and approximate distinct count.

    The estimate has a standard error under 1% and is unaffected by duplicates, row order or
    partitioning.
    """
    hashes = [when(isnotnull(name), xxhash64(name)) for name in map(quoted, df.columns)]
    # The extra row of nulls keeps every column in the result when the input is empty.
    nulls = array_repeat(lit(None).cast("long"), len(hashes))
    unpivoted_df = df.select(posexplode(array(*hashes))).union(
        df.sparkSession.range(1, numPartitions=1).select(posexplode(nulls))
    )
    counts_df = unpivoted_df.groupBy("pos").agg(
        count("col").alias("value_count"),
        approx_count_distinct("col", DISTINCT_COUNT_RSD).alias("distinct_estimate"),
    )
    name = get(lit(df.columns), "pos")
    return counts_df.select(
        name.alias("column_name"), "value_count", "distinct_estimate"
    )


def cast_profile(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the outcomes of casting each string column to 'int' or 'double'.

    Each value is counted as null, junk (non-numeric), overflow, truncated or clean. ``top_junk``
    is the most frequent non-numeric string.
    """
    text = col("text")
    value = col("value")
    int_value = col("value").try_cast("int")
    is_int = col("column_name").isin(
        [name for name, dtype in types.items() if dtype == "int"]
    )
    outcome = (
        when(text.isNull(), "null")
        .when(value.isNull(), "junk")
        .when(is_int & int_value.isNull(), "overflow")
        .when(is_int & (int_value != value), "truncated")
        .otherwise("clean")
    )
    counts_df = (
        df.select(
            explode_named_rows(
                "column_name", {name: {"text": col(name)} for name in types}
            )
        )
        .withColumn("value", number(text))
        .withColumns({"outcome": outcome, "junk": when(value.isNull(), text)})
        .groupBy("column_name", "outcome", "junk")
        .count()
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(types))).alias("column_name")
    )
    count_exprs = [
        F.sum(when(col("outcome") == name, col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("null", "junk", "overflow", "truncated", "clean")
    ]
    frequency_sort_key = when(col("junk").isNotNull(), struct(-col("count"), "junk"))
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*count_exprs, min_by("junk", frequency_sort_key).alias("top_junk"))
    )
