"""Boundary tests for worklists and API call budgets."""

import math
from collections import Counter

from shelfmargin.operators import crawls, usage, worklists
from shelfmargin.queries import sql_definitions
from shelfmargin.queries.freshness import request_batches
from tests.samples import NOW, ago
from tests.tables import make_df, run_sql, values


def test_items_are_rematched_after_more_than_thirty_days(spark):
    rows = [
        ("a", None),
        ("b", ago(days=30)),
        ("c", ago(days=30, microseconds=1)),
        ("d", None),
        ("d", NOW),
        (None, None),
    ]
    items = make_df(
        spark,
        "retail_items",
        [
            dict(wm_id=n, upc=upc, last_matched=matched_at)
            for n, (upc, matched_at) in enumerate(rows)
        ],
    )
    assert values(worklists.items_due_for_match(items, NOW), "upc") == ["a", "c"]


def test_both_pricing_age_thresholds_are_exclusive(spark):
    items = make_df(
        spark,
        "retail_items",
        [dict(wm_id=1, fetched=ago(hours=95.9)), dict(wm_id=2, fetched=ago(hours=96))],
    )
    wm_id_by_asin = {"edge": 1, "never": 1, "no stamp row": 1, "old item": 2}
    listings = [
        dict(asin=asin, wm_id=wm_id, wm_instock=True, free_ship=True)
        for asin, wm_id in wm_id_by_asin.items()
    ]
    timestamps = [
        dict(
            asin="edge",
            az_comp_price=ago(hours=42),
            az_lowest_offer=ago(hours=42, seconds=1),
        ),
        dict(asin="never", az_lowest_offer=NOW),
        dict(asin="old item"),
    ]
    due = worklists.pricing_due(
        make_df(spark, "listings", listings),
        make_df(spark, "listing_stamps", timestamps),
        items,
        NOW,
    )
    assert values(due, "asin", "stage") == [
        ("edge", "az_lowest_offer"),
        ("never", "az_comp_price"),
    ]


def test_fees_are_due_only_after_both_prices_are_refreshed(spark):
    timestamps_by_asin = {
        "due": (NOW, NOW, ago(seconds=1)),
        "first": (NOW, NOW, None),
        "tie": (NOW, NOW, NOW),
        "half": (NOW, None, None),
    }
    timestamps = [
        dict(zip(("asin", *worklists.PRICE_STAGES, "az_fees"), (asin, *row)))
        for asin, row in timestamps_by_asin.items()
    ]
    listings = make_df(
        spark,
        "listings",
        [dict(asin=asin, comp_price=0) for asin in timestamps_by_asin],
    )
    due = worklists.fees_due(listings, make_df(spark, "listing_stamps", timestamps))
    assert values(due, "asin", "ask_price") == [("due", None), ("first", None)]


def test_null_timestamp_is_due_for_added_items_but_not_for_recheck(spark):
    since = ago(hours=1)
    listings = make_df(
        spark, "listings", [dict(asin=asin, wm_id=1) for asin in ("matched", "priced")]
    )
    timestamps = [
        dict(asin="matched", match_to_az=since),
        dict(asin="priced", az_comp_price=NOW, az_lowest_offer=NOW),
    ]
    timestamps = make_df(spark, "listing_stamps", timestamps)
    assert worklists.shortlist_recheck_due(listings, timestamps, since).isEmpty()
    due = values(
        worklists.added_items_due(listings, timestamps, listings, since),
        "asin",
        "stage",
    )
    assert due == [
        ("matched", "az_comp_price"),
        ("matched", "az_lowest_offer"),
        ("priced", "az_fees"),
    ]


def test_merge_worklists_preserves_duplicates_within_each_input(spark):
    queue, refill = (
        make_df(spark, "key string", [dict(key=key) for key in keys])
        for keys in ("aab", "bcc")
    )
    assert values(worklists.merge_worklists(queue, refill, "key"), "key") == list(
        "aabcc"
    )


def test_last_category_starting_within_budget_may_exceed_it(spark):
    categories = [
        dict(full_id="resting", last_searched=ago(days=30), success="4003"),
        dict(full_id="excluded", include=0),
        dict(full_id="first", last_searched=ago(days=31), success="4003", num_items=26),
        dict(full_id="huge", last_searched=NOW, success="success", num_items=5000),
        dict(full_id="new"),
    ]
    plan = crawls.crawl_page_plan(
        make_df(spark, "taxonomy", [row | {"active": True} for row in categories]),
        NOW,
        4747,
    )
    page_counts = Counter(values(plan, "full_id", "calls_before", "within_budget"))
    assert page_counts == {
        ("first", 4747, True): 2,
        ("huge", 4749, True): 40,
        ("new", 4789, False): 1,
    }
    assert values(plan.filter("full_id = 'huge'"), "start_index") == list(
        range(1, 1000, 25)
    )


def test_trailing_window_excludes_bucket_exactly_one_day_old(spark):
    calls_by_bucket = {
        ago(hours=30): 1,
        ago(hours=29, minutes=55): 4749,
        ago(hours=6): 0,
        ago(days=9): 7,
    }
    buckets = make_df(
        spark,
        "usage",
        [
            dict(bucket=bucket, num_queries=count)
            for bucket, count in calls_by_bucket.items()
        ],
    )
    trailing = [
        row[1:]
        for row in values(
            usage.trailing_usage(buckets), "bucket", "trailing_calls", "over_budget"
        )
    ]
    assert trailing == [(7, False), (1, False), (4750, True), (4749, False)]
    assert (
        spark.range(1).select(usage.calls_used(buckets, ago(hours=6))).first()[0]
        == 4749
    )


def test_request_batches_cover_all_pending_work_in_fewest_calls(
    spark, folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    matches, prices, fees, skus = (
        run_sql(folder, sql_definitions()[name])
        for name in ("items_due_for_match", "pricing_due", "fees_due", "active_skus")
    )
    expected = {
        "match": (5, {str(row["wm_id"]) for row in matches}),
        "buy_box": (
            20,
            {row["asin"] for row in prices if row["stage"] == "az_comp_price"},
        ),
        "offers": (
            20,
            {row["asin"] for row in prices if row["stage"] == "az_lowest_offer"},
        ),
        "fees": (4, {row["asin"] for row in fees}),
        "supply": (10, {row["sku"] for row in skus}),
        "lookup": (20, {str(row["wm_id"]) for row in skus if row["wm_id"] is not None}),
    }
    rows = values(request_batches(spark, folder), "operation", "work_key", "batch_id")
    assert {row[0] for row in rows} == set(expected)
    for operation, (max_batch_size, keys) in expected.items():
        assert [key for name, key, _ in rows if name == operation] == sorted(keys)
        batch_sizes = Counter(
            batch_id for name, _, batch_id in rows if name == operation
        )
        assert max(batch_sizes.values()) <= max_batch_size and len(
            batch_sizes
        ) == math.ceil(len(keys) / max_batch_size)
