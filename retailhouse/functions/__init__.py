"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and stay within whole-stage code generation; none is a Python UDF.
"""

from retailhouse.functions.text import blank_to_null, is_blank, trim_spaces
from retailhouse.functions.parse import parse_date, parse_decimal, parse_integer
from retailhouse.functions.keys import surrogate_key
from retailhouse.functions.calendar import date_key, day_name, is_weekend, month_name
from retailhouse.functions.measures import growth_pct, mean, ratio

__all__ = [
    "blank_to_null", "is_blank", "trim_spaces",
    "parse_date", "parse_decimal", "parse_integer",
    "surrogate_key",
    "date_key", "day_name", "is_weekend", "month_name",
    "growth_pct", "mean", "ratio",
]
