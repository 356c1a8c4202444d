"""Hourly discovery. Each pass applies all pending responses fetched before its hour.

Results depend only on the hour and the responses, not on how the responses are split across files. A range of hours is
processed in one batch by building table ``histories``. The final states are stored and the work list log is derived
from the full history, so a backfill produces the same tables and logs as running a pass every hour.

Histories are built and merged back only for the items and listings referenced by the responses. For all other rows, a
pass reads only the columns that determine when they are due. A table that is not yet bucketed is fully rewritten
anyway, so histories are built for all its rows and their final states replace the table without a join.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmargin.functions.times import timestamp_literal
from shelfmargin.operators import (
    backlog,
    histories,
    matching,
    profit,
    progress,
    taxonomy,
)
from shelfmargin.operators.histories import (
    ITEMS,
    LISTINGS,
    STAMPS,
    TRACKED_LISTING_COLUMNS,
)
from shelfmargin.operators.merge import upsert
from shelfmargin.operators.stamps import (
    combine_timestamps,
    source_times,
    find_newer_timestamps,
)
from shelfmargin.operators.timelines import HOUR, HourRange, prepare_fact_updates
from shelfmargin.operators.usage import BUDGET_WINDOW, search_usage
from shelfmargin.plans import catalog, discovery, listings
from shelfmargin.schemas import STAGES
from shelfmargin.sources.marketplace import extract_matched_products
from shelfmargin.sources.responses import failed
from shelfmargin.sources.tables import empty_table
from shelfmargin.sources.warehouse import Warehouse

_PENDING_RESPONSES = "waiting_responses"
_PASS = "hourly/pass"
# States of the same key are highly repetitive, so zstd compresses them much better than the default codec.
_CODEC = "zstd"


def replay_discovery(spark: SparkSession, source: str, target: str) -> Warehouse:
    """Run hourly discovery over the full time range of the responses stored in ``source``."""
    with Warehouse(spark, source, target) as warehouse:
        responses = warehouse.read("responses").filter(
            col("kind").isin(*discovery.KINDS)
        )
        min_fetched, max_fetched = responses.agg(
            F.min("fetched"), F.max("fetched")
        ).first()
        if min_fetched is not None:
            last_hour = floor_to_hour(max_fetched) + HOUR
            warehouse.run_once(
                "hourly/replay",
                last_hour.isoformat(),
                lambda _: stage_responses(warehouse, responses),
            )
            run_pass(warehouse, last_hour, begin_at=floor_to_hour(min_fetched))
    return warehouse


def floor_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def stage_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Decode raw responses and stage them for their hourly pass."""
    warehouse.append(
        _PENDING_RESPONSES, discovery.decode_for_discovery(responses), ["kind"]
    )


def run_pass(
    warehouse: Warehouse, hour: datetime, begin_at: datetime | None = None
) -> None:
    """Update tables and work lists up to ``hour``, and log every hour since the last pass in ``discovery_passes``.

    ``begin_at`` sets an earlier start hour for the first pass only. Profitability and due work are recomputed even
    without new responses. All writes are committed atomically, and hours already processed are skipped.
    """
    last_pass = warehouse.last_run(_PASS)
    hours = HourRange(
        datetime.fromisoformat(last_pass) + HOUR if last_pass else begin_at or hour,
        hour,
    )
    if hours.last < hours.first:
        return
    if warehouse.is_new(_PENDING_RESPONSES):
        stage_responses(warehouse, empty_table(warehouse.spark, "responses"))
    pending = warehouse.read(_PENDING_RESPONSES)
    is_due = col("fetched") < timestamp_literal(hour)
    due_responses = pending.filter(is_due)
    *entries, _ = warehouse.side_by_side(
        lambda: _replay_products(warehouse, hours, due_responses),
        lambda: _replay_categories(warehouse, hours, due_responses),
        lambda: warehouse.log("failed_responses", failed(due_responses)),
    )
    warehouse.replace(_PENDING_RESPONSES, pending.filter(~is_due), ["kind"])
    changes = progress.entry_changes(
        warehouse.read("open_work"), DataFrame.union(*entries), hours
    )
    changes, _ = warehouse.side_by_side(
        lambda: warehouse.keep(changes), warehouse.settle
    )

    discovery.write_work_lists(warehouse, hour, _recent_usage(warehouse, hour))
    warehouse.append(
        "discovery_passes", progress.hourly_progress(changes, due_responses, hours)
    )
    warehouse.replace("open_work", progress.get_open_entries(changes, hour))
    warehouse.commit({_PASS: hour.isoformat()})
    warehouse.remove_superseded(_PENDING_RESPONSES)


def _replay_categories(
    warehouse: Warehouse, hours: HourRange, responses: DataFrame
) -> DataFrame:
    """Update the taxonomy to its final state and return its work list entries."""
    existing, (previous_attempts, _) = warehouse.read(
        "taxonomy"
    ), catalog.log_crawl_attempts(warehouse, responses)
    history = warehouse.keep(
        histories.category_history(hours, existing, responses, previous_attempts)
    )
    intervals = warehouse.keep(
        histories.snapshot_validity_intervals(hours, existing, responses)
    )
    catalog.store_taxonomy(
        warehouse,
        taxonomy.mark_active(
            hours.at_last(history).select(existing.columns), intervals
        ),
        responses,
    )
    return backlog.category_entries(history, intervals)


def _replay_products(
    warehouse: Warehouse, hours: HourRange, responses: DataFrame
) -> DataFrame:
    """Update items, candidates, listings and timestamps to their final states and return their work list entries."""
    item_history, unchanged_items = _item_states(warehouse, hours, responses)
    item_states = item_history.unionByName(unchanged_items)
    listing_states, _ = warehouse.side_by_side(
        lambda: _replay_listings(
            warehouse, hours, responses, item_history, hours.at_last(item_states)
        ),
        lambda: _store_items(
            warehouse, hours.at_last(item_history).drop("since", "until")
        ),
    )
    return backlog.match_entries(item_states).union(
        backlog.quote_entries(listing_states, item_states)
    )


def _item_states(
    warehouse: Warehouse, hours: HourRange, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the history of items referenced by the responses, and a single state for every other item."""
    facts = histories.landed_item_facts(
        catalog.ingest_searched_items(warehouse, responses), responses
    )
    updates = prepare_fact_updates(hours, ITEMS, facts)
    affected, unaffected = warehouse.split(
        "retail_items",
        _distinct_split_keys(warehouse, "retail_items", updates.select("wm_id")),
    )
    return warehouse.keep(
        histories.item_history(hours, affected, updates), _CODEC
    ), hours.throughout(unaffected)


def _distinct_split_keys(
    warehouse: Warehouse, table: str, keys: DataFrame
) -> DataFrame:
    """Return the distinct keys to split a table by. They are never evaluated for an unbucketed table."""
    return (
        warehouse.keep(keys.distinct())
        if warehouse.is_bucketed(table)
        else keys.distinct()
    )


def _store_items(warehouse: Warehouse, final_states: DataFrame) -> None:
    if not warehouse.is_bucketed("retail_items"):
        catalog.store_catalogue(warehouse, final_states)
        return
    updates = final_states.drop("dup")
    catalog.merge_items(
        warehouse,
        partial(upsert, key="wm_id", columns=updates.drop("wm_id").columns),
        updates,
    )


def _store_listings(warehouse: Warehouse, final_states: DataFrame) -> None:
    if not warehouse.is_bucketed("listings"):
        warehouse.replace("listings", final_states)
        return
    warehouse.merge(
        "listings",
        partial(upsert, key="asin", columns=final_states.drop("asin").columns),
        final_states,
    )


def _replay_listings(
    warehouse: Warehouse,
    hours: HourRange,
    responses: DataFrame,
    item_history: DataFrame,
    latest_items: DataFrame,
) -> DataFrame:
    """Update candidates, listings and timestamps, and return the states of all listings with their timestamps."""
    routed = matching.route_matches(extract_matched_products(responses))
    products = warehouse.keep(
        histories.join_items_as_of_match(hours, routed, item_history), _CODEC
    )
    listings.hold_ambiguous_matches(warehouse, products, keep_newer=True)
    facts = histories.landed_listing_facts(
        matching.filter_by_route(products, matching.ACCEPTED), responses
    )
    updates = prepare_fact_updates(hours, LISTINGS, facts)

    listings_df, timestamps, departments = map(
        warehouse.read, ("listings", "listing_stamps", "departments")
    )
    asins = _distinct_split_keys(
        warehouse,
        "listings",
        updates.select("asin").union(
            profit.find_stale_appraisals(listings_df, departments)
        ),
    )
    affected, unaffected = warehouse.split("listings", asins)
    affected_timestamps = (
        warehouse.split("listing_stamps", asins)[0]
        if warehouse.is_bucketed("listings")
        else timestamps
    )
    history = warehouse.keep(
        histories.listing_history(hours, affected, affected_timestamps, updates), _CODEC
    )
    unchanged = hours.throughout(
        unaffected.join(timestamps, "asin", "left").select(*TRACKED_LISTING_COLUMNS)
    )
    listing_states = (
        history.filter("listed").select(unchanged.columns).unionByName(unchanged)
    )

    updated_listings = profit.appraise(
        LISTINGS.rows(hours.at_last(history), listings_df.columns), departments
    )
    _store_listings(warehouse, updated_listings.select(listings_df.columns))
    fetch_times = find_newer_timestamps(
        source_times(hours.at_last(listing_states), latest_items), timestamps, "wm_data"
    )
    new_timestamps = combine_timestamps(
        STAMPS.rows(hours.at_last(history), timestamps.columns), fetch_times
    )
    listings.stamp(warehouse, new_timestamps, keep_newer=True)
    return listing_states


def _recent_usage(warehouse: Warehouse, hour: datetime) -> list[DataFrame]:
    """Return search API usage in the budget window ending at ``hour``, or an empty list if there is no call log."""
    if warehouse.is_new("api_calls"):
        return []
    in_window = col("ts").between(
        timestamp_literal(hour - BUDGET_WINDOW), timestamp_literal(hour)
    )
    return [search_usage(warehouse.read("api_calls").filter(in_window))]
