"""Jobs that maintain the listings: matching, quotes, derived prices and refresh timestamps.

A job that changes the inputs of ``net``, ``dept`` or ``salesrank`` also recomputes that column.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shelfmargin.functions.pricing import MERCHANT_MARKUP
from shelfmargin.functions.times import timestamp_literal
from shelfmargin.operators import matching, profit, stamps
from shelfmargin.operators.candidates import INSERTED, confirmed_matches
from shelfmargin.operators.joins import select_by_keys
from shelfmargin.operators.merge import apply_updates, upsert
from shelfmargin.operators.quotes import (
    BUY_BOX,
    QUOTES,
    QuoteType,
    apply_quotes,
    latest_results,
    quote_times,
)
from shelfmargin.plans.intake import ingest_responses
from shelfmargin.sources.marketplace import extract_matched_products
from shelfmargin.sources.warehouse import Warehouse

_DERIVED_COLUMNS = ("net", "dept", "salesrank")


def stamp(warehouse: Warehouse, times: DataFrame, keep_newer: bool = False) -> None:
    warehouse.merge(
        "listing_stamps", partial(stamps.record_stamps, keep_newer=keep_newer), times
    )


def merge_listings(
    warehouse: Warehouse,
    merge_fn: Callable[..., DataFrame],
    *changes: DataFrame,
    asins: DataFrame | None = None,
    ranks: bool = True,
) -> None:
    """Run ``Warehouse.merge`` on the listings and recompute their net profit and, if ``ranks`` is set, sales rank.

    The first write recomputes all listings, or those in ``asins``. Later writes recompute only the changed rows.
    """
    is_first_write = not warehouse.is_bucketed("listings")
    derive = (
        partial(profit.appraise, departments=warehouse.read("departments"))
        if ranks
        else profit.net_profit
    )

    def merge_and_derive(existing: DataFrame, *updates: DataFrame) -> DataFrame:
        if is_first_write:
            return derive(merge_fn(existing, *updates), asins=asins)
        inputs = struct(*existing.drop(*_DERIVED_COLUMNS).columns)
        derived = derive(
            merge_fn(
                existing.withColumns(
                    {"_given": inputs, "_derived": struct(*_DERIVED_COLUMNS)}
                ),
                *updates,
            )
        )
        unchanged = inputs == col("_given")
        values = {
            name: when(unchanged, col("_derived")[name]).otherwise(col(name))
            for name in _DERIVED_COLUMNS
        }
        return derived.withColumns(values).select(existing.columns)

    warehouse.merge("listings", merge_and_derive, *changes)


def mark_matched(
    warehouse: Warehouse, decoded: DataFrame, item_ids: DataFrame | None = None
) -> None:
    attempts = select_by_keys(matching.match_attempts(decoded), item_ids, "wm_id")
    warehouse.merge(
        "retail_items",
        partial(apply_updates, key="wm_id", columns=["last_matched"]),
        attempts,
    )


def matched_products(
    warehouse: Warehouse, decoded: DataFrame, item_ids: DataFrame | None = None
) -> DataFrame:
    """Return the matched products with their route and retailer item, optionally filtered to ``item_ids``."""
    products = select_by_keys(
        matching.route_matches(extract_matched_products(decoded)), item_ids, "wm_id"
    )
    return warehouse.keep(
        matching.attach_source(products, warehouse.read("retail_items"))
    )


def match_listings(warehouse: Warehouse) -> None:
    """Upsert and timestamp the unambiguous matches, and record when each item was sent for matching."""
    decoded = ingest_responses(warehouse, "match", details=False)
    accepted = matching.filter_by_route(
        matching.route_matches(extract_matched_products(decoded)), matching.ACCEPTED
    )
    with_source = matching.attach_source(accepted, warehouse.read("retail_items"))
    merge_listings(
        warehouse, matching.apply_matches, matching.match_per_listing(with_source)
    )
    stamp(warehouse, matching.match_times(accepted))
    mark_matched(warehouse, decoded)


def hold_ambiguous_matches(
    warehouse: Warehouse, products: DataFrame | None = None, keep_newer: bool = False
) -> None:
    """Upsert ambiguous matches into ``candidates``, and quarantine those whose item is not in the catalogue."""
    products = products or matched_products(
        warehouse, ingest_responses(warehouse, "match")
    )
    ambiguous = matching.filter_by_route(products, matching.AMBIGUOUS)
    merge_fn = partial(matching.upsert_candidates, keep_newer=keep_newer)
    warehouse.merge("candidates", merge_fn, matching.match_per_candidate(ambiguous))
    warehouse.log("sourceless_matches", ambiguous.filter(col("wm_id").isNull()))


def promote_confirmed_matches(warehouse: Warehouse, as_of: datetime) -> None:
    """Promote manually confirmed candidates to listings so that they get priced.

    ``promoted_matches`` records each candidate's outcome. Existing listings never change, so reruns add no duplicates.
    """
    tables = map(warehouse.read, ("candidates", "retail_items", "listings"))
    warehouse.replace("promoted_matches", confirmed_matches(*tables))
    warehouse.settle()
    promoted = (
        warehouse.read("promoted_matches")
        .filter(col("outcome") == INSERTED)
        .drop("unique_id", "outcome")
    )
    ranked = profit.sales_rank_fraction(promoted, warehouse.read("departments"))
    warehouse.merge("listings", partial(upsert, key="asin"), ranked)
    stamp(
        warehouse,
        promoted.select("asin", timestamp_literal(as_of).alias("match_to_az")),
    )


def refresh_quotes(
    warehouse: Warehouse,
    quotes: Sequence[QuoteType] = QUOTES,
    asins: DataFrame | None = None,
    decoded: DataFrame | None = None,
) -> None:
    """Apply the latest price and fee quotes to the listings, and update the timestamps of every requested ASIN."""

    def merge_quotes(listings: DataFrame, *results: DataFrame) -> DataFrame:
        return apply_quotes(listings, dict(zip(quotes, results)))

    decoded = decoded or ingest_responses(warehouse, *(quote.kind for quote in quotes))
    updates = (
        select_by_keys(results, asins, "asin")
        for results in latest_results(decoded, quotes).values()
    )
    merge_listings(
        warehouse, merge_quotes, *updates, asins=asins, ranks=BUY_BOX in quotes
    )
    stamp(warehouse, select_by_keys(quote_times(decoded, quotes), asins, "asin"))


def transfer_source_fields(
    warehouse: Warehouse, item_ids: DataFrame | None = None
) -> None:
    """Copy the catalogue's current prices, stock and shipping state to the listings, and update their profit."""
    transform = partial(
        profit.transfer_source_fields,
        items=warehouse.read("retail_items"),
        item_ids=item_ids,
    )
    if item_ids is None:
        warehouse.update("listings", transform)
    else:
        warehouse.revise(
            "listings",
            transform,
            select_by_keys(warehouse.read("listings"), item_ids, "wm_id"),
        )


def set_target_prices(
    warehouse: Warehouse,
    asins: DataFrame | None = None,
    box_markup: Decimal = MERCHANT_MARKUP,
    no_box_markup: Decimal = MERCHANT_MARKUP,
) -> None:
    """Derive the listings' selling prices from competing offers, and update their profit."""

    def reprice(listings: DataFrame, asins: DataFrame | None) -> DataFrame:
        return profit.net_profit(
            profit.target_price(listings, asins, box_markup, no_box_markup), asins
        )

    update_selected_listings(warehouse, reprice, asins)


def compute_net_profit(warehouse: Warehouse, asins: DataFrame | None = None) -> None:
    """Compute and store each listing's net profit per unit."""
    update_selected_listings(warehouse, profit.net_profit, asins)


def compute_sales_ranks(warehouse: Warehouse, asins: DataFrame | None = None) -> None:
    """Compute and store each listing's department and sales rank."""
    update_selected_listings(
        warehouse,
        partial(profit.sales_rank_fraction, departments=warehouse.read("departments")),
        asins,
    )


def appraise(warehouse: Warehouse, asins: DataFrame | None = None) -> None:
    update_selected_listings(
        warehouse,
        partial(profit.appraise, departments=warehouse.read("departments")),
        asins,
    )


def update_selected_listings(
    warehouse: Warehouse, transform: Callable[..., DataFrame], asins: DataFrame | None
) -> None:
    """Apply ``transform(listings, asins=asins)`` to the buckets containing ``asins``, or to all buckets if None."""
    if asins is None:
        warehouse.rewrite(warehouse.whole("listings"), partial(transform, asins=None))
    else:
        warehouse.merge(
            "listings",
            lambda df, keys: transform(df, asins=keys),
            asins.select("asin").distinct(),
        )


def record_stamp_events(warehouse: Warehouse) -> None:
    """Merge the refresh event log into the listing timestamps, and quarantine invalid events."""
    events = warehouse.read("stamp_events")
    warehouse.log(
        "rejected_events",
        events.withColumn("reason", stamps.event_reject_reason()).dropna(
            subset="reason"
        ),
    )
    stamp(warehouse, stamps.event_times(events))


def stamp_source_freshness(warehouse: Warehouse) -> None:
    """Record when each listing's retailer item was last fetched."""
    stamp(
        warehouse,
        stamps.source_times(warehouse.read("listings"), warehouse.read("retail_items")),
    )
