"""Queries that run the end-to-end jobs and return the updated listings or SKUs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.operators.inventory import active_skus, with_listing
from shelfmargin.plans import discovery, refreshes
from shelfmargin.queries._trial import AS_OF, trial_target

_QUOTE_COLUMNS = ("comp_price", "lowest_fba", "lowest_merch", "my_price", "fees_est")


def discovery_cycle(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all listings after one discovery cycle over the raw responses."""
    listings = discovery.discovery_cycle(
        spark, folder, trial_target(spark), as_of
    ).read("listings")
    return listings.select(
        "asin",
        "wm_id",
        "wm_price",
        "wm_instock",
        "free_ship",
        *_QUOTE_COLUMNS,
        "net",
        "dept",
        "salesrank"
    )


def refresh_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the initial shortlist with refreshed quotes, flagging the listings that still qualify."""
    rechecked = refreshes.refresh_shortlist(spark, folder, trial_target(spark)).read(
        "shortlist_recheck"
    )
    return rechecked.select(
        "asin", "wm_price", *_QUOTE_COLUMNS, "salesrank", "net_before", "net", "kept"
    )


def add_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load, match and price the manually selected items, and return their listings."""
    warehouse = refreshes.add_items(spark, folder, trial_target(spark))
    added = warehouse.read("listings").join(
        warehouse.read("added_listings"), "asin", "left_semi"
    )
    return added.select(
        "asin",
        "az_name",
        "wm_id",
        "wm_price",
        *_QUOTE_COLUMNS,
        "net",
        "dept",
        "salesrank"
    )


def refresh_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return every active SKU with its refreshed balances, supply, prices, profit and sales rank."""
    warehouse = refreshes.refresh_inventory(spark, folder, trial_target(spark))
    skus = active_skus(warehouse.read("skus")).select(
        "sku", "asin", "enroute", "stock", "fnsku", "processing", "available"
    )
    return with_listing(
        skus,
        warehouse.read("listings"),
        "wm_price",
        "wm_instock",
        *_QUOTE_COLUMNS,
        "net",
        "salesrank"
    )
