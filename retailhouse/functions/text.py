"""Text cleaning that touches only the ASCII space (U+0020).

Tabs, no-break spaces and carriage returns are data and must survive, so
these helpers never use a general whitespace class.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; Spark's trim removes only those."""
    return F.trim(col)


def blank_to_null(col: Column) -> Column:
    """Trim spaces, then turn the empty string into null."""
    return F.nullif(trim_spaces(col), F.lit(""))


def is_blank(col: Column) -> Column:
    """True when the value is null or empty after trimming spaces; never null."""
    return F.coalesce(trim_spaces(col) == F.lit(""), F.lit(True))
