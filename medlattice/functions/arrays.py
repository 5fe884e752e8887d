"""Array helpers. Arrays in results are sorted by code point, and empty rather than null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_list(value: Column | str) -> Column:
    """Aggregate the non-null values of a group into a sorted array."""
    return F.sort_array(F.collect_list(value))


def sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values of a group into a sorted array."""
    return F.sort_array(F.collect_set(value))


def collect_list_ordered_by(value: str, order_by: str) -> Column:
    """Aggregate the values of a group into an array ordered by another column."""
    return sorted_list(F.struct(order_by, value)).getField(value)


def empty_if_null(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def null_if_empty(values: Column | str) -> Column:
    """Replace an empty array with null."""
    return F.nullif(values, F.array())


def comma_separated(values: Column | str) -> Column:
    """Join an array into a comma-separated string."""
    return F.array_join(values, ", ")
