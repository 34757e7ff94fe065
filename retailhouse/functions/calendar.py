"""Calendar attributes of a date column, with English names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """The date as the integer yyyymmdd; null for a null date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_name(day: Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(day, "MMMM")


def day_name(day: Column) -> Column:
    """Full English weekday name, such as 'Sunday'."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(day).isin(1, 7)
