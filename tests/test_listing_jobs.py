import pytest

from shelfmargin.operators.candidates import candidate_attributes
from shelfmargin.plans import listings
from shelfmargin.sources.tables import create_keys_df
from tests.samples import (
    NOW,
    ago,
    make_buy_box_xml,
    fees,
    matches,
    offers,
    product,
    ranks,
    make_response,
    xml,
)
from tests.tables import values


@pytest.fixture
def matched_site(site):
    relationships_xml = xml(
        "Relationships/VariationParent/Identifiers/MarketplaceASIN/ASIN", "P"
    )
    ambiguous_products = [
        product("C", "Salt &amp; pepper", relationships_xml, ranks(("toys", 5))),
        product("D"),
    ]
    body = matches(
        {
            "1": [product("A")],
            "2": [product("B")],
            "3": ambiguous_products,
            "9": [product("E"), product("F")],
        }
    )
    site.put(
        retail_items=[
            dict(wm_id=n, price=n, in_stock="AVAILABLE") for n in range(1, 6)
        ],
        listings=[dict(asin="A", az_name="Stored", wm_id=5, wm_price=5)],
        candidates=[dict(unique_id="3D", wm_id=3, asin="D", verdict=True)],
        responses=[
            make_response(
                1,
                "match",
                body,
                2,
                id_type="upc",
                requested_keys=["1", "2", "3", "9"],
                wm_ids=[1, 2, 3, 9],
            ),
            make_response(
                2, "match", None, 1, id_type="upc", requested_keys=["4"], wm_ids=[4]
            ),
        ],
    )
    return site


def test_timestamps_only_accepted_matches_but_sets_last_matched_on_all_requested_items(
    matched_site,
):
    matched_site.run(listings.match_listings)
    assert matched_site.read("listings", "asin", "az_name", "wm_id", "wm_price") == [
        ("A", "Stored", 5, 1),
        ("B", "Mug", 2, 2),
    ]
    assert matched_site.read("listing_stamps", "asin", "match_to_az") == [
        ("A", ago(hours=2)),
        ("B", ago(hours=2)),
    ]
    last_matched = dict(matched_site.read("retail_items", "wm_id", "last_matched"))
    assert last_matched == {
        **dict.fromkeys([1, 2, 3], ago(hours=2)),
        4: ago(hours=1),
        5: None,
    }


def test_ambiguous_matches_become_candidates_with_attributes_unless_item_is_missing(
    matched_site,
):
    matched_site.run(listings.hold_ambiguous_matches)
    candidates_df = candidate_attributes(matched_site.warehouse().read("candidates"))
    assert values(
        candidates_df, "unique_id", "title", "var_parent", "ranks", "verdict"
    ) == [
        ("3C", "Salt & pepper", "P", [{"category_id": "toys", "rank": 5}], None),
        ("3D", "Mug", None, None, True),
    ]
    assert matched_site.read("sourceless_matches", "asin") == ["E", "F"]


def test_quotes_insert_no_listings_but_timestamp_all_requested_asins_on_success(site):
    site.put(
        listings=[dict(asin=asin, comp_price=9, lowest_fba=9) for asin in "AB"],
        listing_stamps=[dict(asin="A", az_comp_price=NOW, az_fees=NOW)],
        responses=[
            make_response(
                1,
                "buy_box",
                make_buy_box_xml(A=2, X=2),
                2,
                requested_keys=["A", "B", "X", None],
            ),
            make_response(2, "buy_box", make_buy_box_xml(A=3), 3, requested_keys=["A"]),
            make_response(3, "offers", offers("A"), 1),
            make_response(4, "fees", None, 1, requested_keys=["A"]),
            make_response(5, "fees", fees(B=(20, 4)), 1),
        ],
    )
    site.run(listings.refresh_quotes)
    assert site.read("listings", "asin", "comp_price", "lowest_fba", "fees_est") == [
        ("A", 2, None, None),
        ("B", 9, 9, 4),
    ]
    timestamps = site.read("listing_stamps", "asin", "az_comp_price", "az_fees")
    assert timestamps == [
        ("A", ago(hours=2), NOW),
        ("B", ago(hours=2), None),
        ("X", ago(hours=2), None),
    ]
    assert site.read("failed_responses", "response_id") == [4]


def test_derived_columns_are_computed_only_for_given_keys(spark, site):
    sales_ranks = [
        dict(category_id="unmapped", rank=1),
        None,
        dict(category_id="toys", rank=20),
    ]
    site.put(
        listings=[
            dict(asin=asin, wm_id=n, comp_price=30, fees_est=5, ranks=sales_ranks)
            for n, asin in enumerate("AB")
        ],
        retail_items=[dict(wm_id=n, price=10) for n in range(2)],
        departments=[dict(category_id="toys", dept_name="Toys", num_products=1000)],
    )
    with site.warehouse() as warehouse:
        listings.transfer_source_fields(
            warehouse, create_keys_df(spark, [1], "wm_id", "bigint")
        )
        for job in (
            listings.set_target_prices,
            listings.compute_net_profit,
            listings.compute_sales_ranks,
        ):
            job(
                warehouse,
                create_keys_df(spark, ["B", "B", "unknown"], "asin", "string"),
            )
    assert site.read(
        "listings", "asin", "wm_price", "my_price", "net", "dept", "salesrank"
    ) == [
        ("A", None, None, None, None, None),
        ("B", 10, 30, 15, "Toys", 0.02),
    ]


def test_last_valid_event_sets_timestamp_and_invalid_events_are_quarantined(site):
    events = [
        ("A", "az_fees", NOW),
        ("A", "az_fees", ago(seconds=1.5)),
        ("A", "az_fees", None),
        (None, "az_fees", NOW),
    ]
    events += [("B", "AZ_FEES", NOW), ("B", None, NOW)]
    site.put(
        stamp_events=[
            dict(event_id=n, asin=asin, stage=stage, ts=ts)
            for n, (asin, stage, ts) in enumerate(events)
        ]
        * 2
    )
    site.run(listings.record_stamp_events)
    assert site.read("listing_stamps", "asin", "az_fees") == [("A", ago(seconds=2))]
    reasons = site.read("rejected_events", "event_id", "reason")
    assert reasons == [
        (2, "no_time"),
        (3, "no_asin"),
        (4, "unknown_stage"),
        (5, "unknown_stage"),
    ]


def test_confirmed_match_is_inserted_and_timestamped_once(site):
    candidate_rows = [
        ("1A", 1, "A", True),
        ("2A", 2, "A", True),
        ("2B", 2, "B", None),
        ("9C", 9, "C", True),
    ]
    site.put(
        retail_items=[dict(wm_id=wm_id, price=wm_id) for wm_id in (1, 2)],
        candidates=[
            dict(zip(("unique_id", "wm_id", "asin", "verdict"), row))
            for row in candidate_rows
        ],
    )
    for as_of, expected_outcome in (
        (ago(hours=1), "inserted"),
        (NOW, "already_listed"),
    ):
        site.run(listings.promote_confirmed_matches, as_of)
        outcomes = dict(site.read("promoted_matches", "unique_id", "outcome"))
        assert outcomes == {"1A": expected_outcome, "2A": "conflict", "9C": "no_item"}
        assert site.read("listings", "asin", "wm_price") == [("A", 1)]
        assert site.read("listing_stamps", "asin", "match_to_az") == [
            ("A", ago(hours=1))
        ]
