"""Small array helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform, try_element_at


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def coalesce_to_empty_array(values: Column) -> Column:
    return coalesce(values, array())
