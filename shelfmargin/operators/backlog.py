"""Compute the open intervals of work list entries from the table histories, for all hours in one batch.

An entry has a ``work_list``, ``work_key`` and ``last_done``. ``since`` and ``until`` bound its open interval.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    nullif,
    try_add,
    when,
)

from shelfmargin.operators import barcodes, crawls, worklists
from shelfmargin.operators.taxonomy import snapshot_id
from shelfmargin.operators.timelines import (
    next_full_hour,
    merge_adjacent_intervals,
    intersect_intervals,
)


def category_entries(categories: DataFrame, snapshot_intervals: DataFrame) -> DataFrame:
    """Build work list entries for included categories while they are active.

    A leaf with an ``update_uuid`` is active while that snapshot is the latest. Before the first snapshot, or without
    an ``update_uuid``, its ``active`` flag is used instead.
    """
    included = categories.filter(crawls.is_included())
    no_snapshot = lit("")
    snapshot_ids = array_compact(
        array(nullif("update_uuid", no_snapshot), when(col("active"), no_snapshot))
    )
    tagged = included.filter(isnotnull("update_uuid")).withColumn(
        "reign", explode(snapshot_ids)
    )
    snapshots = snapshot_intervals.select(
        coalesce(snapshot_id("active_seen"), no_snapshot).alias("reign"),
        "since",
        "until",
    )
    active = intersect_intervals(tagged, broadcast(snapshots), "reign").drop("reign")
    active = active.unionByName(included.filter(isnull("update_uuid") & col("active")))
    cooldown = when(crawls.may_be_empty(), lit(crawls.EMPTY_CATEGORY_COOLDOWN))
    return _build_entries(active, "categories", "full_id", "last_searched", cooldown)


def match_entries(items: DataFrame) -> DataFrame:
    """Build matching entries for items while their barcode is unique, based on running totals per barcode."""
    # Emit both interval bounds from one scan, so partial aggregation combines adjacent states before the shuffle.
    bounds_expr = "explode(map(1, since, -1, until)) AS (holders, since)"
    events = barcodes.barcode_contributions(items, 1, "since", "until").selectExpr(
        "upc", "holder_ids", bounds_expr
    )
    deltas = barcodes.sum_barcode_totals(events, "since").filter(
        (col("holders") != 0) | (col("holder_ids") != 0)
    )
    window = Window.partitionBy("upc").orderBy("since")
    totals = {
        name: total.over(window)
        for name, total in barcodes.barcode_aggregates().items()
    }
    barcode_history = deltas.withColumns(
        {**totals, "until": lead("since").over(window)}
    )
    unique_intervals = barcode_history.filter(col("holders") == 1).select(
        col("holder_ids").alias("wm_id"), "since", "until"
    )
    matchable = intersect_intervals(
        items.select("wm_id", "last_matched", "since", "until"),
        unique_intervals,
        "wm_id",
    )
    return _build_entries(
        matchable, "match_to_az", "wm_id", "last_matched", lit(worklists.MATCH_MAX_AGE)
    )


def quote_entries(listings: DataFrame, items: DataFrame) -> DataFrame:
    """Build price and fee entries from timestamped listing states. Prices are requested only for fresh items."""
    expires_at = next_full_hour(
        try_add("fetched", lit(worklists.ITEM_MAX_AGE - timedelta.resolution))
    )
    recent = items.filter(isnotnull("fetched")).select(
        "wm_id", "since", least("until", expires_at).alias("until")
    )
    sellable = intersect_intervals(
        listings.filter(worklists.is_sellable()),
        merge_adjacent_intervals(recent, "wm_id"),
        "wm_id",
    )
    max_age = lit(worklists.PRICE_MAX_AGE)
    price_entries = (
        _build_entries(sellable, stage, "asin", stage, max_age)
        for stage in worklists.PRICE_STAGES
    )
    repriced = listings.filter(
        worklists.has_competition() & worklists.awaits_fee_quote()
    )
    return reduce(
        DataFrame.union,
        price_entries,
        _build_entries(repriced, "az_fees", "asin", "az_fees"),
    )


def _build_entries(
    states: DataFrame,
    work_list: str,
    key: str,
    last_done: str,
    max_age: Column | None = None,
) -> DataFrame:
    since = (
        col("since")
        if max_age is None
        else greatest("since", next_full_hour(try_add(last_done, max_age)))
    )
    entries = states.select(
        lit(work_list), col(key).cast("string"), last_done, since, "until"
    )
    return entries.toDF("work_list", "work_key", "last_done", "since", "until").filter(
        col("since") < col("until")
    )
