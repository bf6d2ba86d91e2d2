"""SQL fragments shared by the DuckDB reference queries."""

from lintel.layouts import MEASURE_TYPES

SINGLE_HOME = "property_type NOT IN ('LOT', 'MULTI_FAMILY')"


def number(text: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if invalid."""
    cast_expr = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    numeric_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"CASE WHEN regexp_full_match({text}, {numeric_pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def truncated(value: str) -> str:
    """Return SQL that truncates a double toward zero to a 32-bit integer, or null on overflow."""
    return f"try_cast(trunc({value}) AS INTEGER)"


def whole_number(text: str) -> str:
    """Return SQL that parses a string column as a number and truncates it to an integer."""
    return truncated(number(text))


def build_typed_sql(table: str) -> str:
    """Return a subquery that casts a raw table's measures and parses its crawl time as ``run_at``."""
    parsers = {"int": whole_number, "double": number}
    measures = ", ".join(
        f"{parsers[dtype](name)} AS {name}" for name, dtype in MEASURE_TYPES.items()
    )
    return f"(SELECT * REPLACE ({measures}), {RUN_AT} AS run_at FROM {table})"


def r2(actual: str, predicted: str) -> str:
    """Return a SQL aggregate for the coefficient of determination (R-squared)."""
    r2_expr = f"1 - avg(({predicted} - {actual}) ** 2) / var_pop({actual})"
    return f"CASE WHEN min({actual}) < max({actual}) THEN {r2_expr} END"


def rmse(actual: str, predicted: str) -> str:
    """Return a SQL aggregate for the root mean squared error."""
    return f"sqrt(avg(({predicted} - {actual}) ** 2))"


_PARSED_RUN_DATE = "try_strptime(run_date, '%Y-%m-%d %H:%M:%S')"
RUN_AT = f"CASE WHEN strftime({_PARSED_RUN_DATE}, '%Y-%m-%d %H:%M:%S') = run_date THEN {_PARSED_RUN_DATE} END"

DEDUPLICATED_UPDATES = "(SELECT DISTINCT * FROM listing_updates)"

LAND_UNIT = """coalesce(land_space_unit, CASE
    WHEN property_type IN ('CONDO', 'TOWNHOUSE', 'APARTMENT', 'MANUFACTURED') THEN 'N/A'
    ELSE 'Unknown' END)"""

LAND_SQFT = """CASE
    WHEN land_space_unit IS NULL OR land_space_unit NOT IN ('acres', 'sqft') THEN 0
    WHEN land_space < 0 THEN 0
    WHEN land_space_unit = 'acres' THEN land_space * 43560
    ELSE land_space END"""
