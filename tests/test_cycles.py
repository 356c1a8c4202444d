"""End-to-end job tests on a dataset small enough to verify by hand."""

import pytest

from shelfmargin.plans import discovery, listings, refreshes
from tests.samples import (
    NOW,
    ago,
    make_buy_box_xml,
    fees,
    item,
    matches,
    offers,
    page,
    product,
    make_response,
    tree,
    xml,
)
from tests.tables import assert_same_rows, collect_records

TOY_DEPARTMENTS = [dict(category_id="toys", dept_name="Toys", num_products=100)]
SELLABLE_FIELDS = dict(
    wm_instock=True, free_ship=True, ranks=[dict(category_id="toys", rank=1)]
)
MATCH_RESPONSE = make_response(
    3,
    "match",
    matches(
        {"1": [product("A")], "2": [product("B")], "3": [product("C"), product("D")]}
    ),
    7,
    requested_keys=["1", "2", "3"],
    wm_ids=[1, 2, 3],
)
QUOTE_RESPONSES = [
    make_response(
        4, "buy_box", make_buy_box_xml(A=30, B=30), 6, requested_keys=["A", "B"]
    ),
    make_response(5, "offers", offers("A", ("Merchant", 20)), 5, requested_keys=["A"]),
    make_response(6, "fees", fees(A=(23, 4), B=(12, 4)), 8, requested_keys=["A", "B"]),
]


def stop(*args, **kwargs):
    raise InterruptedError


def test_resumed_discovery_cycle_matches_uninterrupted_run(spark, site, monkeypatch):
    search_page = page(*(item(n, str(n), 10) for n in range(1, 5)), item(5, "x"))
    search_response = make_response(
        2, "search", search_page, 8, crawl_id="c", category_id="1_2_3"
    )
    responses = [
        make_response(1, "taxonomy", tree(("1_2_3", "Mugs")), 9),
        search_response,
        MATCH_RESPONSE,
        *QUOTE_RESPONSES,
        make_response(7, "fees", None),
    ]
    site.put(departments=TOY_DEPARTMENTS, responses=responses)
    baseline_warehouse = discovery.discovery_cycle(
        spark, site.source, f"{site.target}-unbroken", NOW
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(listings, "stamp", stop)
        discovery.discovery_cycle(spark, site.source, site.target, NOW)
    assert site.read("listings", "asin") == []
    retail_items_location = site.warehouse().locations()["retail_items"]
    site.put(responses=[*responses, make_response(8, "fees", fees(A=(99, 9)))])
    resumed_warehouse = discovery.discovery_cycle(spark, site.source, site.target, NOW)

    assert resumed_warehouse.locations()["retail_items"] == retail_items_location
    assert resumed_warehouse.locations().keys() == baseline_warehouse.locations().keys()
    for table_name in baseline_warehouse.locations():
        assert_same_rows(
            collect_records(resumed_warehouse.read(table_name)),
            collect_records(baseline_warehouse.read(table_name)),
        )
    assert site.read("listings", "asin", "net", "salesrank") == [
        ("A", 9, 0.05),
        ("B", -2, 0.05),
    ]
    assert (
        site.read("listing_stamps", "wm_data", "match_to_az")
        == [(ago(hours=8), ago(hours=7))] * 2
    )
    assert site.read("candidates", "unique_id") == ["3C", "3D"]
    assert site.read("taxonomy", "success", "num_items") == [("success", 5)]
    assert site.read("due_pages", "full_id", "calls_before") == [("1_2_3", 1)]
    assert site.read("due_matches", "wm_id") == [4]
    assert site.read("due_prices", "asin", "stage") == [("B", "az_lowest_offer")]
    assert site.read("due_fees", "asin", "ask_price") == [("A", 23)]
    assert (
        site.read("failed_responses", "response_id"),
        site.read("rejected_items", "wm_id"),
    ) == ([7], [5])


def test_refresh_shortlist_drops_unprofitable_listings_without_adding_new_ones(
    spark, site
):
    shortlisted_rows = [
        dict(asin=asin, wm_price=10, my_price=20, fees_est=4, **SELLABLE_FIELDS)
        for asin in "AB"
    ]
    site.put(
        departments=TOY_DEPARTMENTS,
        listings=[
            *shortlisted_rows,
            dict(asin="X", wm_price=10, my_price=1, fees_est=4, **SELLABLE_FIELDS),
        ],
        responses=[
            *QUOTE_RESPONSES,
            make_response(7, "fees", fees(X=(99, 4)), requested_keys=["X"]),
        ],
    )
    refreshes.refresh_shortlist(spark, site.source, site.target)
    assert site.read("shortlist_recheck", "asin", "net_before", "net", "kept") == [
        ("A", 6, 9, True),
        ("B", 6, -2, False),
    ]
    assert site.read("shortlist", "asin", "position", "salesrank") == [("A", 1, 0.01)]
    assert site.read("listings", "asin", "net") == [("A", 9), ("B", -2), ("X", -13)]
    assert site.read("listing_stamps", "asin") == ["A", "B"]


def test_add_items_bypasses_filters_and_commits_nothing_when_interrupted(
    spark, site, monkeypatch
):
    lookup_page = page(
        *(item(n, "shared", 10, stock="Not available") for n in (1, 2, 3))
    )
    site.put(
        departments=TOY_DEPARTMENTS,
        responses=[
            make_response(1, "lookup", lookup_page),
            MATCH_RESPONSE,
            *QUOTE_RESPONSES,
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(listings, "stamp", stop)
        refreshes.add_items(spark, site.source, site.target, [1, 3])
    assert site.warehouse().locations() == {}

    refreshes.add_items(spark, site.source, site.target, [1, 3])
    assert site.read("retail_items", "wm_id", "last_matched") == [
        (1, ago(hours=7)),
        (3, ago(hours=7)),
    ]
    assert site.read("listings", "asin", "wm_instock", "net", "dept") == [
        ("A", False, 9, "Toys")
    ]
    assert site.read("listing_stamps", "asin", "match_to_az", "az_fees") == [
        ("A", ago(hours=7), ago(hours=8))
    ]
    assert site.read("candidates", "unique_id") == ["3C", "3D"]


def test_refresh_inventory_only_updates_rows_for_active_skus(spark, site):
    members = (
        xml("member", xml("SellerSKU", sku), xml("TotalSupplyQuantity", 3))
        for sku in ("new", "retired")
    )
    supply_response = make_response(
        2, "supply", xml("R/ListInventorySupplyResult/InventorySupplyList", *members)
    )
    site.put(
        departments=TOY_DEPARTMENTS,
        skus=[dict(sku="retired", asin="B", wm_id=2, discontinue=True)],
        purchases=[
            dict(purchase_id="P", sku="new", asin="A", wm_id=1, bought=5, received=2)
        ],
        retail_items=[dict(wm_id=n, price=7) for n in (1, 2)],
        listings=[
            dict(asin="A", wm_id=1, wm_price=1),
            dict(asin="B", wm_id=2, wm_price=1, my_price=3, fees_est=1),
        ],
        responses=[
            make_response(1, "lookup", page(item(1, price=10), item(2, price=10))),
            supply_response,
            *QUOTE_RESPONSES,
        ],
    )
    refreshes.refresh_inventory(spark, site.source, site.target)
    assert site.read("skus", "sku", "enroute", "stock", "processing") == [
        ("new", 3, 2, 3),
        ("retired", None, None, None),
    ]
    assert site.read("retail_items", "wm_id", "price") == [(1, 10), (2, 7)]
    assert site.read("listings", "asin", "wm_price", "comp_price", "net") == [
        ("A", 10, 30, 9),
        ("B", 1, None, None),
    ]
    assert site.read("listing_stamps", "asin", "wm_data") == [("A", ago(hours=1))]


def test_decoded_responses_are_partitioned_by_kind_and_deleted_after_cycle(
    spark, site, monkeypatch
):
    site.put(responses=[MATCH_RESPONSE, *QUOTE_RESPONSES])
    original_stamp = listings.stamp
    partition_names = []

    def record_partitions_and_stamp(*args):
        partition_names.extend(
            sorted(
                path.name
                for path in site.root.glob("target/decoded_responses/*/kind=*")
            )
        )
        original_stamp(*args)

    monkeypatch.setattr(listings, "stamp", record_partitions_and_stamp)
    discovery.discovery_cycle(spark, site.source, site.target, NOW)
    assert partition_names == ["kind=buy_box", "kind=fees", "kind=match", "kind=offers"]
    assert not list(site.root.glob("target/decoded_responses/*/kind=*"))
