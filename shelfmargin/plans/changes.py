"""Incremental loads that publish a change data feed for downstream systems."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmargin.operators import changes
from shelfmargin.operators.merge import upsert
from shelfmargin.operators.quotes import QUOTE_KINDS
from shelfmargin.plans import catalog, listings
from shelfmargin.plans.intake import ingest_new_responses
from shelfmargin.sources.retailer import extract_lookup_items
from shelfmargin.sources.warehouse import Warehouse

KINDS = ("search", "lookup", *QUOTE_KINDS)


def keyed_change_feed(warehouse: Warehouse) -> None:
    """Apply new items and quotes to the catalog and listings, and publish the changes made by each response.

    Each ``change_feed`` record contains the row identifier, the response, the row's ``version`` and each changed
    column's old and new values as strings. Only buckets containing affected keys are read and written. Response IDs
    are committed with their changes, so the job is idempotent under retries and duplicate deliveries.
    """
    decoded = ingest_new_responses(warehouse, "fed_responses", *KINDS)

    def apply_item_changes() -> DataFrame:
        items = catalog.ingest_searched_items(warehouse, decoded).unionByName(
            extract_lookup_items(decoded), allowMissingColumns=True
        )
        writes = changes.item_writes(items)
        existing_items = warehouse.covering(
            "retail_items", writes.select("wm_id").distinct()
        )
        item_changes = changes.item_changes(existing_items, writes)
        catalog.load_items(warehouse, items)
        return item_changes

    def apply_listing_changes() -> DataFrame:
        writes = changes.listing_writes(decoded)
        existing_listings = warehouse.covering(
            "listings", writes.select("asin").distinct()
        )
        listing_changes = changes.listing_changes(existing_listings, writes)
        listings.refresh_quotes(warehouse, decoded=decoded)
        return listing_changes

    all_changes = warehouse.keep(
        DataFrame.union(
            *warehouse.side_by_side(apply_item_changes, apply_listing_changes)
        )
    )
    version_buckets = warehouse.holding(
        "row_versions", all_changes.select(changes.row_name())
    )
    versioned_changes = changes.assign_versions(all_changes, version_buckets.rows)
    warehouse.append("change_feed", versioned_changes)
    latest_versions = versioned_changes.groupBy("row_name").agg(
        F.max("version").alias("version")
    )
    warehouse.rewrite(
        version_buckets,
        partial(upsert, key="row_name", columns=["version"]),
        latest_versions,
    )
