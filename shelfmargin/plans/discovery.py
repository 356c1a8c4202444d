"""Discovery pipeline: turn raw responses into matched, priced and ranked listings, and lists of pending work."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from shelfmargin.operators import crawls, matching, worklists
from shelfmargin.operators.quotes import (
    QUOTE_KINDS,
    apply_quotes,
    latest_results,
    quote_times,
)
from shelfmargin.operators.stamps import combine_timestamps, source_times
from shelfmargin.operators.usage import calls_used
from shelfmargin.plans import catalog, listings
from shelfmargin.sources.responses import decode, failed, repartition_for_parsing
from shelfmargin.sources.warehouse import Warehouse

KINDS = ("taxonomy", "search", "match", *QUOTE_KINDS)
_DECODED = "decoded_responses"


def discovery_cycle(
    spark: SparkSession, source: str, target: str, as_of: datetime
) -> Warehouse:
    """Run one pass over the responses in ``source``, writing to ``target``. Rerun to resume after an interruption.

    Each step is committed with ``as_of`` as its run ID, and a retry resumes after the last committed step. The first
    step stages the decoded responses partitioned by kind, so a resumed run skips parsing and uses the same input even
    if more has arrived since. The last step clears the staged responses.
    """

    def finalize(warehouse: Warehouse) -> None:
        write_work_lists(warehouse, as_of)
        warehouse.update(_DECODED, lambda decoded: decoded.limit(0))

    steps = {
        "decode": lambda wh: wh.replace(
            _DECODED, decode_for_discovery(wh.read("responses")), ["kind"]
        ),
        "catalog": lambda wh: load_retailer_data(wh, wh.read(_DECODED)),
        "listings": lambda wh: load_marketplace_data(wh, wh.read(_DECODED)),
        "work_lists": finalize,
    }
    with Warehouse(spark, source, target) as warehouse:
        for name, step in steps.items():
            warehouse.run_once(f"discovery/{name}", as_of.isoformat(), step)
        warehouse.remove_superseded(_DECODED)
    return warehouse


def decode_for_discovery(responses: DataFrame) -> DataFrame:
    return decode(repartition_for_parsing(responses, *KINDS), *KINDS)


def load_retailer_data(warehouse: Warehouse, decoded: DataFrame) -> None:
    """Update the taxonomy and the catalog from decoded responses."""

    def load_taxonomy() -> None:
        catalog.sync_taxonomy(warehouse, decoded)
        catalog.record_crawls(warehouse, decoded)

    def load_catalog() -> None:
        catalog.load_search_pages(warehouse, decoded)
        listings.mark_matched(warehouse, decoded)

    warehouse.side_by_side(
        load_catalog,
        load_taxonomy,
        lambda: warehouse.log("failed_responses", failed(decoded)),
    )


def load_marketplace_data(warehouse: Warehouse, decoded: DataFrame) -> None:
    """Update the listings' matches, prices, profitability and stage timestamps."""
    products, latest_quotes = warehouse.side_by_side(
        lambda: listings.matched_products(warehouse, decoded),
        lambda: latest_results(decoded),
    )
    accepted = matching.filter_by_route(products, matching.ACCEPTED)
    matched = matching.upsert_listings(warehouse.read("listings"), accepted)

    def update_prices() -> None:
        warehouse.replace("listings", apply_quotes(matched, latest_quotes))
        listings.appraise(warehouse)

    def update_timestamps() -> None:
        fetch_times = source_times(matched, warehouse.read("retail_items"))
        timestamps = combine_timestamps(
            fetch_times, matching.match_times(accepted), quote_times(decoded)
        )
        listings.stamp(warehouse, timestamps)

    warehouse.side_by_side(
        update_prices,
        update_timestamps,
        lambda: listings.hold_ambiguous_matches(warehouse, products),
    )


def write_work_lists(
    warehouse: Warehouse, as_of: datetime, other_usage: Sequence[DataFrame] = ()
) -> None:
    items, listings_df, timestamps = map(
        warehouse.read, ("retail_items", "listings", "listing_stamps")
    )
    # Batch, live and crawl usage all count the same calls and any of them may lag, so take the maximum.
    usage_tables = [
        *map(warehouse.read, ("usage", "live_usage", "crawl_usage")),
        *other_usage,
    ]
    used_calls = greatest(*(calls_used(usage, as_of) for usage in usage_tables))
    warehouse.replace(
        "due_pages",
        crawls.crawl_page_plan(warehouse.read("taxonomy"), as_of, used_calls),
    )
    warehouse.replace("due_matches", worklists.items_due_for_match(items, as_of))
    warehouse.replace(
        "due_prices", worklists.pricing_due(listings_df, timestamps, items, as_of)
    )
    warehouse.replace("due_fees", worklists.fees_due(listings_df, timestamps))
