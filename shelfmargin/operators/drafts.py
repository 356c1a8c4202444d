"""Enrich manually entered sheet rows before they are uploaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, min_by, struct, when

from shelfmargin.functions.values import non_empty
from shelfmargin.operators.joins import lookup
from shelfmargin.sources.sheets import DRAFTS

# Rows with more populated cells than this are treated as manually completed and left unchanged.
MAX_SPARSE_ROW_FIELDS = 2


def complete_rows(drafts: DataFrame, listings: DataFrame, skus: DataFrame) -> DataFrame:
    """Fill in sparse rows from their listing, looked up by ASIN, falling back to item id and then SKU."""
    sku_lookup = skus.select("sku", col("asin").alias("sku_asin"), "my_name")
    enriched = lookup(_with_item_asin(drafts, listings), sku_lookup, "sku")
    sku_asin = when(col("wm_id").isNull(), col("sku_asin"))
    enriched = _fill_from_listing(
        enriched.withColumns(
            _sparse_row_assignments(asin=coalesce("asin", "item_asin", sku_asin))
        ),
        listings,
    )
    name = when(
        col("listing").isNotNull(),
        coalesce(non_empty(col("my_name")), "listing.az_name"),
    )
    return enriched.withColumns(_sparse_row_assignments(name=name)).select(
        "row_id", *DRAFTS.columns
    )


def complete_rows_manual(
    drafts: DataFrame,
    purchases: DataFrame,
    review_notes: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Fill in sparse rows from their listing and review note, resolving a missing ASIN from the item's purchases."""
    enriched = _with_item_asin(drafts, purchases).withColumns(
        _sparse_row_assignments(asin=coalesce("asin", "item_asin"))
    )
    notes = review_notes.select(
        col("asin").alias("reviewed_asin"), col("notes").alias("review_note")
    )
    enriched = _fill_from_listing(enriched, listings).withColumn(
        "reviewed_asin", _when_sparse(col("asin"))
    )
    with_notes = lookup(enriched, notes, "reviewed_asin")
    return with_notes.withColumn("notes", coalesce("review_note", "notes")).select(
        "row_id", *DRAFTS.columns
    )


def reuse_shortest_sku(drafts: DataFrame, skus: DataFrame) -> DataFrame:
    """Replace each row's SKU with the shortest existing SKU for its ASIN, to avoid splitting inventory."""
    shortest_skus = skus.groupBy("asin").agg(
        min_by("sku", struct(length("sku"), "sku")).alias("known_sku")
    )
    return lookup(drafts, shortest_skus, "asin").select(
        "row_id",
        "asin",
        col("sku").alias("typed_sku"),
        coalesce("known_sku", "sku").alias("sku"),
        col("known_sku").isNotNull().alias("reused"),
    )


def _with_item_asin(drafts: DataFrame, asin_source: DataFrame) -> DataFrame:
    return lookup(
        drafts,
        asin_source.groupBy("wm_id").agg(F.min("asin").alias("item_asin")),
        "wm_id",
    )


def _fill_from_listing(drafts: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``listing`` struct, and copy its non-zero item id and non-empty barcode and brand into sparse rows."""
    listing_struct = struct(
        when(col("wm_id") != 0, col("wm_id")).alias("wm_id"),
        *(non_empty(col(name)).alias(name) for name in ("upc", "az_brand", "az_name")),
    )
    joined = lookup(
        drafts, listings.select("asin", listing_struct.alias("listing")), "asin"
    )
    return joined.withColumns(
        _sparse_row_assignments(
            **{name: col(f"listing.{name}") for name in ("wm_id", "upc", "az_brand")}
        )
    )


def _when_sparse(value: Column) -> Column:
    return when(col("num_filled") <= MAX_SPARSE_ROW_FIELDS, value)


def _sparse_row_assignments(**values: Column) -> dict[str, Column]:
    """Build column assignments that apply only to sparse rows, and only where the new value is not null."""
    return {name: coalesce(_when_sparse(value), name) for name, value in values.items()}
