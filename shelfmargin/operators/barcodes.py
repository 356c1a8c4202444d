"""Maintain per-barcode totals incrementally, so a load re-aggregates only the barcodes it changes.

``holders`` counts the items with a barcode and ``holder_ids`` is the XOR of their ids. Both can be updated when an item
is added or removed without reading the other items, and when only one remains the XOR equals its id. Even a placeholder
barcode shared by millions of items therefore takes one row and is never joined to those items.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_and, col, isnotnull, isnull, lit

from shelfmargin.operators.merge import upsert


def barcode_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that combine ``barcode_contributions`` rows or their subtotals."""
    return {"holders": F.sum("holders"), "holder_ids": bit_xor("holder_ids")}


def barcode_contributions(
    items: DataFrame, sign: int, *columns: str | Column
) -> DataFrame:
    """Return each item's contribution to its barcode totals. ``sign`` is 1 for an addition and -1 for a removal."""
    contribution_cols = lit(sign).alias("holders"), col("wm_id").alias("holder_ids")
    return items.filter(isnotnull("upc")).select("upc", *columns, *contribution_cols)


def sum_barcode_totals(contributions: DataFrame, *group_cols: str) -> DataFrame:
    return contributions.groupBy("upc", *group_cols).agg(
        *(total.alias(name) for name, total in barcode_aggregates().items())
    )


def count_items_per_barcode(items: DataFrame) -> DataFrame:
    return sum_barcode_totals(barcode_contributions(items, 1))


def find_barcode_changes(
    flagged_items: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``wm_id``, ``old_upc`` and ``upc`` for items that ``transform`` inserts or whose barcode it changes."""
    updated = transform(flagged_items.withColumn("old_upc", col("upc")))
    return updated.filter(
        isnull("dup") | ~col("upc").eqNullSafe(col("old_upc"))
    ).select("wm_id", "old_upc", "upc")


def compute_barcode_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in the totals of each affected barcode."""
    return sum_barcode_totals(
        barcode_contributions(changes, 1).union(
            barcode_contributions(changes.withColumn("upc", col("old_upc")), -1)
        )
    )


def apply_barcode_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated totals for the changed barcodes. ``former_holder`` is set if a barcode had exactly one item."""
    joined = deltas.join(
        stored.toDF("upc", "old_holders", "old_ids"), "upc", "left"
    ).fillna(0)
    return joined.selectExpr(
        "upc",
        "old_holders + holders AS holders",
        "old_ids ^ holder_ids AS holder_ids",
        "if(old_holders = 1, old_ids, null) AS former_holder",
    )


def store_counts(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    return upsert(stored, recounted, "upc", ["holders", "holder_ids"]).filter(
        col("holders") > 0
    )


def find_affected_items(recounted: DataFrame) -> DataFrame:
    """Return each changed barcode's sole item, if any, before (``dup`` true) and after (``dup`` false) the change."""
    sole_items_expr = "explode(map(true, former_holder, false, if(holders = 1, holder_ids, null))) AS (dup, wm_id)"
    return recounted.selectExpr(sole_items_expr).dropna()


def recompute_duplicate_flags(changes: DataFrame, recounted: DataFrame) -> DataFrame:
    """Recompute ``dup`` wherever it may have changed: for items in ``changes`` or from ``find_affected_items``."""
    changed_items = changes.select("wm_id", isnotnull("upc").alias("dup"))
    return (
        changed_items.unionByName(find_affected_items(recounted))
        .groupBy("wm_id")
        .agg(bool_and("dup").alias("dup"))
    )
