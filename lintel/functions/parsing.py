"""Parse numbers and timestamps from crawled text. Invalid input yields null instead of an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hex, which are not valid measurements.
_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_SHORT_DECIMAL = r"\A-?+\d{1,30}+\.?+\d{0,30}+\z"
_DATE_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def number(text: Column) -> Column:
    """Parse ``text`` as a finite double: '3', ' 3.0 ' and '3e0' give 3.0; '$1,500' gives null."""
    is_finite = text.rlike(_NUMBER) & (F.abs(text.try_cast("double")) < math.inf)
    # Fast path: short decimals are the common case and cannot overflow, so they are cast only once.
    return when(text.rlike(_SHORT_DECIMAL) | is_finite, text).try_cast("double")


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, truncating toward zero. Return null on overflow."""
    return when(text.rlike(_NUMBER), text).try_cast("double").try_cast("int")


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD hh:mm:ss`` timestamp. Invalid formats or dates give null."""
    return when(text.rlike(_DATE_TIME), text).try_cast("timestamp_ntz")


def valid_date_text(text: Column) -> Column:
    """Return ``text`` if it is a valid timestamp, else null. Valid strings sort chronologically."""
    return when(parse_timestamp(text).isNotNull(), text)
