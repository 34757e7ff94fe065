"""Strict parsers from trimmed text to typed values.

Spark's own casts are lenient: they strip control characters, accept
exponents and read ``2013`` as a date. Each parser here first checks the
exact text shape with a regular expression anchored with ``\\z`` (so a
trailing carriage return does not match), and only then casts with
``try_cast`` so that an out-of-range value becomes null instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional sign followed by digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits with at most one decimal point, at least one digit.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
# The three accepted date layouts.
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BASIC_PATTERN = r"^[0-9]{8}\z"


def parse_integer(text: Column, data_type: T.DataType = T.LongType()) -> Column:
    """Sign and digits only, in range for ``data_type``; anything else is null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: T.DecimalType) -> Column:
    """Plain decimal text rounded half away from zero to the type's scale.

    Currency signs, thousands separators, exponents, percent signs and
    parentheses all give null, as does a value too large for the type.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """``M/d/yyyy``, ``yyyy-MM-dd`` or ``yyyyMMdd`` naming a real calendar day."""
    return (
        F.when(text.rlike(MONTH_FIRST_PATTERN), F.try_to_date(text, "M/d/yyyy"))
        .when(text.rlike(ISO_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(BASIC_PATTERN), F.try_to_date(text, "yyyyMMdd"))
    )
