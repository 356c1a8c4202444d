"""Streams that merge landed responses into the catalog and the listings.

Each stored value tracks its source response and is only overwritten by a later one. The result is therefore
independent of arrival order, batch boundaries and replays, and the tables are the only state.
Each batch reads and writes only the buckets of the affected keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmargin.operators.histories import ITEMS, LISTINGS, item_facts, quote_facts
from shelfmargin.operators.quotes import QUOTE_KINDS
from shelfmargin.operators.timelines import resolve_facts
from shelfmargin.plans import catalog, changes, listings
from shelfmargin.plans.intake import ingest_responses
from shelfmargin.streaming.landing import Feed


def stream_catalog(feed: Feed) -> StreamingQuery:
    """Update ``retail_items`` and its duplicate UPC flags as search responses arrive."""

    def apply_batch(responses: DataFrame, batch_id: int) -> None:
        with feed.warehouse(responses=responses) as warehouse:
            search_items = catalog.ingest_searched_items(
                warehouse, ingest_responses(warehouse, "search")
            )
            catalog.merge_items(
                warehouse,
                ITEMS.merge,
                resolve_facts([item_facts(search_items)], "wm_id"),
            )

    with feed.warehouse() as warehouse:
        warehouse.run_once("stream_catalog", "started", catalog.flag_duplicate_upcs)
    return feed.start("catalog", feed.responses("search"), apply_batch)


def stream_listing_profit(feed: Feed) -> StreamingQuery:
    """Update the competing prices, fee, profit and demand in ``listings`` as quotes arrive."""

    def apply_batch(responses: DataFrame, batch_id: int) -> None:
        with feed.warehouse(responses=responses) as warehouse:
            facts = quote_facts(ingest_responses(warehouse, *QUOTE_KINDS))
            listings.merge_listings(
                warehouse, LISTINGS.merge, resolve_facts(facts, "asin")
            )

    with feed.warehouse() as warehouse:
        warehouse.run_once("stream_listing_profit", "started", listings.appraise)
    return feed.start("listing_profit", feed.responses(*QUOTE_KINDS), apply_batch)


def stream_change_feed(feed: Feed) -> StreamingQuery:
    """Run ``keyed_change_feed`` on incoming responses. Unlike in the other streams, the last to arrive wins."""

    def apply_batch(responses: DataFrame, batch_id: int) -> None:
        with feed.warehouse(responses=responses) as warehouse:
            changes.keyed_change_feed(warehouse)

    return feed.start("change_feed", feed.responses(*changes.KINDS), apply_batch)
