"""Build work lists of stale records to refresh, and batch them into API requests."""

import operator
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, least, lit, struct

from shelfmargin.functions.pricing import selling_price
from shelfmargin.functions.times import timestamp_literal
from shelfmargin.operators.catalog import select_unique_upc_items
from shelfmargin.operators.inventory import active_skus
from shelfmargin.operators.joins import lookup, select_by_keys, exclude_keys
from shelfmargin.operators.ordering import with_unordered_index

MATCH_MAX_AGE = timedelta(days=30)
PRICE_MAX_AGE = timedelta(hours=42)
# Listings are priced only if their retailer item was fetched within this window.
ITEM_MAX_AGE = timedelta(days=4)

PRICE_STAGES = ("az_comp_price", "az_lowest_offer")
# Maximum number of keys per API request, by operation.
BATCH_SIZES = {
    "match": 5,
    "buy_box": 20,
    "offers": 20,
    "fees": 4,
    "supply": 10,
    "lookup": 20,
}


def items_due_for_match(
    items: DataFrame, as_of: datetime, max_age: timedelta = MATCH_MAX_AGE
) -> DataFrame:
    """Return items with a unique UPC that were never matched or were last matched more than ``max_age`` ago."""
    unique_upc_items = select_unique_upc_items(items, "last_matched")
    return unique_upc_items.filter(_not_since("last_matched", as_of - max_age)).select(
        "wm_id", "upc", "last_matched"
    )


def pricing_due(
    listings: DataFrame,
    timestamps: DataFrame,
    items: DataFrame,
    as_of: datetime,
    price_max_age: timedelta = PRICE_MAX_AGE,
    item_max_age: timedelta = ITEM_MAX_AGE,
) -> DataFrame:
    """Return the stale price stages of listings whose item is in stock, ships free and was fetched recently."""
    sellable = listings.filter(is_sellable()).select("asin", "wm_id")
    recent_items = items.filter(
        col("fetched") > timestamp_literal(as_of - item_max_age)
    ).select("wm_id")
    is_stale = {
        stage: _not_since(stage, as_of - price_max_age) for stage in PRICE_STAGES
    }
    return _pending_stages(
        timestamps,
        lookup(sellable, recent_items, "wm_id", "left_semi").select("asin"),
        is_stale,
    )


def is_sellable() -> Column:
    return col("wm_instock") & col("free_ship")


def has_competition() -> Column:
    return coalesce("comp_price", "lowest_fba", "lowest_merch").isNotNull()


def awaits_fee_quote() -> Column:
    """Check that both price timestamps are set and the fee timestamp is missing or older than both. Never null."""
    is_priced = col("az_comp_price").isNotNull() & col("az_lowest_offer").isNotNull()
    return is_priced & (
        col("az_fees").isNull() | (col("az_fees") < least(*PRICE_STAGES))
    )


def fees_due(listings: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return listings with competing offers and a missing or stale fee quote, with the price to request fees for."""
    with_competition = listings.filter(has_competition())
    pending = timestamps.filter(awaits_fee_quote()).select("asin", "az_fees")
    return pending.join(
        with_competition.select("asin", selling_price().alias("ask_price")), "asin"
    )


def shortlist_recheck_due(
    shortlisted: DataFrame, timestamps: DataFrame, since: datetime
) -> DataFrame:
    """Return the pending quote stages of a recheck started at ``since``. Stages that never ran are skipped."""
    is_stale = {stage: col(stage) < timestamp_literal(since) for stage in PRICE_STAGES}
    needs_fees = _repriced(since) & (col("az_fees") < timestamp_literal(since))
    return _pending_stages(
        timestamps, shortlisted.select("asin"), is_stale | {"az_fees": needs_fees}
    )


def added_items_due(
    listings: DataFrame, timestamps: DataFrame, item_ids: DataFrame, since: datetime
) -> DataFrame:
    """Return pending quote stages for manually added items in a run started at ``since``. Pricing follows matching."""
    is_matched = col("match_to_az") >= timestamp_literal(since)
    is_stale = {stage: is_matched & _not_since(stage, since) for stage in PRICE_STAGES}
    needs_fees = _repriced(since) & _not_since("az_fees", since)
    selected_listings = select_by_keys(
        listings.select("asin", "wm_id"), item_ids, "wm_id"
    )
    return _pending_stages(
        timestamps, selected_listings, is_stale | {"az_fees": needs_fees}
    )


def inventory_fees_due(
    skus: DataFrame, timestamps: DataFrame, since: datetime
) -> DataFrame:
    """Return the SKUs repriced by a refresh started at ``since`` whose fee quote predates that refresh."""
    pending = timestamps.filter(
        _repriced(since) & (col("az_fees") < timestamp_literal(since))
    ).select("asin", "az_fees")
    return lookup(skus.select("sku", "asin"), pending, "asin", "inner").select(
        "sku", "asin", "az_fees"
    )


def merge_worklists(queue: DataFrame, refill: DataFrame, key: str) -> DataFrame:
    """Append the refill entries whose key is not already queued. ``origin`` records each row's source."""
    new_entries = exclude_keys(refill, queue, key)
    return queue.withColumn("origin", lit("queue")).unionByName(
        new_entries.withColumn("origin", lit("refill"))
    )


def open_work(
    items: DataFrame,
    listings: DataFrame,
    timestamps: DataFrame,
    skus: DataFrame,
    as_of: datetime,
) -> dict[str, DataFrame]:
    """Return a single-column DataFrame of pending keys for each operation."""
    due_prices = pricing_due(listings, timestamps, items, as_of)
    active = active_skus(skus)
    return {
        "match": items_due_for_match(items, as_of).select("wm_id"),
        "buy_box": due_prices.filter(col("stage") == "az_comp_price").select("asin"),
        "offers": due_prices.filter(col("stage") == "az_lowest_offer").select("asin"),
        "fees": fees_due(listings, timestamps).select("asin"),
        "supply": active.select("sku"),
        "lookup": active.select("wm_id").dropna().distinct(),
    }


def request_batches(
    pending_keys: Mapping[str, DataFrame], sizes: Mapping[str, int] = BATCH_SIZES
) -> DataFrame:
    """Split each operation's distinct keys into request batches. Only the last batch may be partial."""
    worklists = (
        keys.toDF("work_key").select(
            lit(operation).alias("operation"),
            col("work_key").cast("string"),
            lit(sizes[operation]).alias("size"),
        )
        for operation, keys in pending_keys.items()
    )
    indexed = with_unordered_index(
        reduce(DataFrame.unionByName, worklists), "operation", "earlier"
    )
    return indexed.select(
        "operation", "work_key", expr("earlier div size").alias("batch_id")
    )


def _not_since(timestamp_col: str, cutoff: datetime) -> Column:
    return col(timestamp_col).isNull() | (
        col(timestamp_col) < timestamp_literal(cutoff)
    )


def _repriced(since: datetime) -> Column:
    return (col("az_comp_price") > timestamp_literal(since)) & (
        col("az_lowest_offer") > timestamp_literal(since)
    )


def _pending_stages(
    timestamps: DataFrame, scope: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ASIN in ``scope`` and stage whose condition is true, with its ``last_done`` timestamp."""
    stages = array(
        *(
            struct(
                lit(stage).alias("stage"),
                col(stage).alias("last_done"),
                condition.alias("is_open"),
            )
            for stage, condition in conditions.items()
        )
    )
    pending = timestamps.filter(reduce(operator.or_, conditions.values())).join(
        scope, "asin"
    )
    extra_cols = scope.drop("asin").columns
    return (
        pending.select("*", inline(stages))
        .filter("is_open")
        .select("asin", "stage", *extra_cols, "last_done")
    )
