"""Cross-table integrity checks for inconsistencies that silently distort prices and balances."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfmargin.functions.ledger import units_enroute, units_in_stock
from shelfmargin.functions.values import is_true
from shelfmargin.operators.joins import lookup
from shelfmargin.operators.profit import source_fields
from shelfmargin.schemas import TABLES

AUDITED_TABLES = (
    "retail_items",
    "listings",
    "listing_stamps",
    "candidates",
    "skus",
    "purchases",
    "taxonomy",
)


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``finding``, with ``table_name`` and ``row_key`` identifying the offending row.

    Detects dangling references (``unknown_item``, ``unknown_listing``, ``unknown_category``, ``no_stamps``,
    ``unregistered_sku``), denormalized values that differ from their source (``stale_copy``, ``item_differs``,
    ``asin_differs``) and negative inventory balances (``negative_enroute``, ``negative_stock``). Null foreign keys are
    not violations.
    """
    copied_fields = source_fields()
    # Project each referenced table to its join key and one struct, which is null after the join if there is no match.
    items_df = tables["retail_items"].select(
        "wm_id", struct(*(v.alias(n) for n, v in copied_fields.items())).alias("item")
    )
    item_keys_df = tables["retail_items"].selectExpr("wm_id", "struct(true) AS item")
    listings_df = tables["listings"].selectExpr("asin", "struct(wm_id) AS listing")
    stamps_df = tables["listing_stamps"].selectExpr("asin", "struct(true) AS stamps")
    skus_df = tables["skus"].selectExpr("sku", "struct(asin) AS stored_sku")
    categories_df = tables["taxonomy"].selectExpr(
        "full_id AS path", "struct(true) AS category"
    )

    def check_table(
        table_name: str, lookup_dfs: list[DataFrame], **conditions: Column
    ) -> DataFrame:
        joined_df = reduce(
            lambda acc, df: lookup(acc, df, df.columns[0]),
            lookup_dfs,
            tables[table_name],
        )
        findings = array_compact(
            array(
                *(when(condition, finding) for finding, condition in conditions.items())
            )
        )
        row_key = col(*TABLES[table_name].key).cast("string").alias("row_key")
        return joined_df.select(
            lit(table_name).alias("table_name"),
            row_key,
            explode(findings).alias("finding"),
        )

    unknown_item = _is_dangling_reference("wm_id", "item")
    unknown_listing = _is_dangling_reference("asin", "listing")
    violation_dfs = [
        check_table(
            "retail_items",
            [categories_df],
            unknown_category=_is_dangling_reference("path", "category"),
        ),
        check_table(
            "listings",
            [items_df, stamps_df],
            unknown_item=unknown_item,
            no_stamps=isnull("stamps"),
            stale_copy=col("item") != struct(*copied_fields),
        ),
        check_table("listing_stamps", [listings_df], unknown_listing=unknown_listing),
        check_table("candidates", [item_keys_df], unknown_item=unknown_item),
        check_table(
            "skus",
            [item_keys_df, listings_df],
            unknown_item=unknown_item,
            unknown_listing=unknown_listing,
            item_differs=col("wm_id") != col("listing.wm_id"),
        ),
        check_table(
            "purchases",
            [item_keys_df, listings_df, skus_df],
            unknown_item=unknown_item,
            unknown_listing=unknown_listing,
            unregistered_sku=_is_dangling_reference("sku", "stored_sku")
            & ~is_true(col("omit_from_skus")),
            asin_differs=col("asin") != col("stored_sku.asin"),
            negative_enroute=units_enroute() < 0,
            negative_stock=units_in_stock() < 0,
        ),
    ]
    return reduce(DataFrame.union, violation_dfs)


def _is_dangling_reference(foreign_key_col: str, match_col: str) -> Column:
    return isnotnull(foreign_key_col) & isnull(match_col)
