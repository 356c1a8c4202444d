"""Generic table operations: column projection, primary key validation and order-preserving lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shelfmargin.operators.joins import lookup
from shelfmargin.operators.ordering import with_row_number


def sheet_view(
    df: DataFrame, columns: Sequence[str], condition: Column | str | None = None
) -> DataFrame:
    """Select a sheet's columns, optionally filtering by ``condition``. Missing columns are filled with nulls."""
    filtered = df if condition is None else df.filter(condition)
    return filtered.select(
        *(
            name if name in df.columns else lit(None).cast("string").alias(name)
            for name in columns
        )
    )


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if the key column is missing or contains nulls or duplicates."""
    if key not in df.columns:
        raise ValueError(f"Key {key!r} is not among the columns {df.columns}")
    counts = df.groupBy(col(key).alias("value")).agg(count("*").alias("num_rows"))
    if violation := counts.filter(
        col("value").isNull() | (col("num_rows") > 1)
    ).first():
        raise ValueError(
            f"Key {key!r} is {violation.value!r} in {violation.num_rows} rows"
        )


def lookup_in_order(
    df: DataFrame, keys: DataFrame, join_key: str, order_col: str
) -> DataFrame:
    """Look up the row for each entry in ``keys`` and number the results by ``order_col``, dropping unmatched keys."""
    matched = lookup(keys.select(order_col, join_key), df, join_key, "inner")
    return with_row_number(matched, [order_col]).select(
        order_col, "position", *df.columns
    )
