"""End-to-end jobs over a subset of the listings: the shortlist, manually selected items and owned inventory.

Each job commits once, so an interrupted run changes nothing and is safe to retry.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmargin.operators import matching, profit
from shelfmargin.operators.inventory import active_skus
from shelfmargin.operators.joins import flag_keys, select_by_keys
from shelfmargin.operators.quotes import (
    QUOTE_KINDS,
    apply_quotes,
    latest_results,
    quote_times,
)
from shelfmargin.operators.stamps import combine_timestamps, source_times
from shelfmargin.plans import catalog, inventory, listings
from shelfmargin.plans.exports import restricted_brands
from shelfmargin.plans.intake import ingest_responses
from shelfmargin.sources.sheets import PICKED_ITEMS, read_sheet_keys
from shelfmargin.sources.tables import create_keys_df
from shelfmargin.sources.warehouse import Warehouse


def refresh_shortlist(
    spark: SparkSession,
    source: str,
    target: str,
    min_net: Decimal = profit.MIN_NET,
    max_salesrank: float = profit.MAX_SALESRANK,
) -> Warehouse:
    """Build the shortlist, refresh its quotes and rebuild it to filter out transient price outliers.

    The final list is exported as the ``shortlist`` sheet. ``shortlist_recheck`` holds the initial list, with each
    listing's profit before the refresh (``net_before``) and whether it still qualifies (``kept``).
    """
    with Warehouse(spark, source, target) as warehouse:
        decoded = ingest_responses(warehouse, *QUOTE_KINDS)
        criteria = (restricted_brands(warehouse), min_net, max_salesrank)
        current = profit.transfer_source_fields(
            warehouse.read("listings"), warehouse.read("retail_items")
        )
        with_metrics = profit.appraise(current, warehouse.read("departments"))
        initial_shortlist = warehouse.keep(
            profit.shortlist(with_metrics, *criteria).select(
                "asin", col("net").alias("net_before")
            )
        )

        warehouse.replace(
            "listings",
            profit.net_profit(
                apply_quotes(with_metrics, latest_results(decoded), initial_shortlist)
            ),
        )
        listings.stamp(
            warehouse, quote_times(decoded).join(initial_shortlist, "asin", "left_semi")
        )
        warehouse.settle()

        refreshed = warehouse.read("listings").join(initial_shortlist, "asin")
        final_shortlist = profit.rank_by_profit(profit.shortlist(refreshed, *criteria))
        warehouse.replace(
            "shortlist_recheck", flag_keys(refreshed, final_shortlist, "asin", "kept")
        )
        warehouse.export("shortlist", final_shortlist)
    return warehouse


def add_items(
    spark: SparkSession,
    source: str,
    target: str,
    item_ids: DataFrame | Sequence[int] | None = None,
) -> Warehouse:
    """Load, match and price manually selected items, regardless of UPC, stock or age.

    ``item_ids`` defaults to the ids in the ``add_items`` sheet. Accepted ASINs are written to ``added_listings``.
    """
    with Warehouse(spark, source, target) as warehouse:
        if item_ids is None:
            item_ids = warehouse.keep(
                read_sheet_keys(warehouse.read("sheet_rows"), PICKED_ITEMS).distinct()
            )
        elif not isinstance(item_ids, DataFrame):
            item_ids = create_keys_df(spark, item_ids, "wm_id", "bigint")
        decoded = ingest_responses(warehouse, "lookup", "match", *QUOTE_KINDS)
        catalog.load_lookups(warehouse, decoded, item_ids)
        listings.mark_matched(warehouse, decoded, item_ids)
        warehouse.settle()

        products = listings.matched_products(warehouse, decoded, item_ids)
        listings.hold_ambiguous_matches(warehouse, products)
        accepted = matching.filter_by_route(products, matching.ACCEPTED).filter(
            col("wm_id").isNotNull()
        )
        warehouse.merge(
            "listings", matching.apply_matches, matching.match_per_listing(accepted)
        )
        warehouse.replace("added_listings", accepted.select("asin").distinct())
        _reprice(warehouse, decoded, accepted, matching.match_times(accepted))
    return warehouse


def refresh_inventory(spark: SparkSession, source: str, target: str) -> Warehouse:
    """Refresh owned inventory: SKUs, balances, source prices, quotes, supply, sales rank and profit.

    Items and listings without an active SKU are left unchanged.
    """
    with Warehouse(spark, source, target) as warehouse:
        decoded = ingest_responses(warehouse, "lookup", "supply", *QUOTE_KINDS)
        inventory.update_skus(warehouse)
        inventory.refresh_supply(warehouse, decoded, active_only=True)
        warehouse.settle()

        active = active_skus(warehouse.read("skus"))
        catalog.load_lookups(warehouse, decoded, active)
        warehouse.settle()

        listings.transfer_source_fields(warehouse, active)
        _reprice(warehouse, decoded, active)
    return warehouse


def _reprice(
    warehouse: Warehouse, decoded: DataFrame, asins: DataFrame, *extra_times: DataFrame
) -> None:
    """Update quotes, sales rank, profit and timestamps (including ``extra_times``) for the listings in ``asins``."""
    departments = warehouse.read("departments")
    results = latest_results(decoded)

    def merge_quotes(
        existing: DataFrame, keys: DataFrame, *updates: DataFrame
    ) -> DataFrame:
        return profit.appraise(
            apply_quotes(existing, dict(zip(results, updates)), keys), departments, keys
        )

    affected_buckets = warehouse.holding("listings", asins)
    warehouse.rewrite(
        affected_buckets,
        merge_quotes,
        asins.select("asin").distinct(),
        *results.values()
    )
    warehouse.settle()
    fetch_times = source_times(
        warehouse.read("listings"), warehouse.read("retail_items")
    )
    listings.stamp(
        warehouse,
        select_by_keys(
            combine_timestamps(fetch_times, quote_times(decoded), *extra_times),
            asins,
            "asin",
        ),
    )
