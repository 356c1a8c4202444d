"""Tests for hourly discovery: idle hours, backlogs, late-arriving responses and restarts."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest

from shelfmargin.plans import listings, uploads
from shelfmargin.plans.hourly import replay_discovery, run_pass, stage_responses
from shelfmargin.queries import streams
from shelfmargin.sources.scratch import ScratchTables
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming.discovery import continuous_discovery, discovery_pass
from tests import row_by_row, samples
from tests.samples import (
    NOW,
    ago,
    make_buy_box_xml,
    fees,
    item,
    matches,
    page,
    product,
    ranks,
    make_response,
    tree,
)
from tests.tables import assert_same_rows, write_landing_file, collect_records, values

COUNT_COLUMNS = ("answered", "open_before", "worked_off", "newly_due", "open_after")
PRICED_TABLES = dict(
    retail_items=[
        dict(
            wm_id=1,
            fetched=ago(hours=50),
            price=19,
            in_stock="Available",
            free_ship="true",
        )
    ],
    listings=[
        dict(
            asin="A",
            wm_id=1,
            wm_instock=True,
            free_ship=True,
            wm_price=10,
            my_price=20,
            fees_est=4,
        )
    ],
    listing_stamps=[dict(asin="A", az_comp_price=ago(hours=43))],
)


def match(response_id: int, hours_ago: float, *products: str) -> dict:
    return make_response(
        response_id,
        "match",
        matches({"1": products}),
        hours_ago,
        requested_keys=["1"],
        wm_ids=[1],
    )


def get_worklist_changes(site) -> list[tuple]:
    passes_df = site.warehouse().read("discovery_passes")
    return values(
        passes_df.filter("answered + worked_off + newly_due > 0"),
        "as_of",
        "work_list",
        *COUNT_COLUMNS,
    )


def get_published_worklists(warehouse: Warehouse) -> list[tuple]:
    """Return the entries of the four worklists as published to the client."""
    categories_df = warehouse.read("taxonomy").join(
        warehouse.read("due_pages"), "full_id", "left_semi"
    )
    worklist_dfs = [
        categories_df.selectExpr("'categories'", "full_id", "last_searched"),
        warehouse.read("due_matches").selectExpr(
            "'match_to_az'", "string(wm_id)", "last_matched"
        ),
        warehouse.read("due_prices").select("stage", "asin", "last_done"),
        warehouse.read("due_fees").selectExpr("'az_fees'", "asin", "az_fees"),
    ]
    return [tuple(row) for df in worklist_dfs for row in df.collect()]


def test_each_pass_resumes_open_work_even_after_a_failure(site, feed, monkeypatch):
    # The match response arrives early and is deferred until the pass for its hour.
    write_landing_file(
        feed,
        "responses",
        make_response(1, "search", page(item(1, "1"), item(2, "2")), 1.5),
        match(2, 0.5, product("A")),
    )
    discovery_pass(feed, ago(minutes=1))
    assert site.read("due_matches", "wm_id") == [1, 2]

    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(listings, "stamp", None)
        discovery_pass(feed, NOW)
    continuous_discovery(feed, [NOW, NOW])
    assert get_worklist_changes(site) == [
        (ago(hours=1), "match_to_az", 0, 0, 0, 2, 2),
        (NOW, "az_comp_price", 0, 0, 0, 1, 1),
        (NOW, "az_lowest_offer", 0, 0, 0, 1, 1),
        (NOW, "match_to_az", 1, 2, 1, 0, 1),
    ]
    assert site.read("open_work", "work_key", "due_since") == [
        ("2", ago(hours=1)),
        ("A", NOW),
        ("A", NOW),
    ]
    assert site.read("waiting_responses", "response_id") == []


def test_idle_hours_expire_prices_restore_budget_and_pick_up_changes_from_other_jobs(
    site, feed
):
    site.put(
        **PRICED_TABLES
        | {
            "listings": [
                PRICED_TABLES["listings"][0]
                | {"ranks": [dict(category_id="toys", rank=5)]}
            ]
        },
        taxonomy=[dict(full_id="1_2_3", active=True)],
        api_calls=[
            dict(call_id=1, ts=ago(hours=44), call_type="search", num_queries=5000)
        ],
        departments=[dict(category_id="toys", dept_name="Toys", num_products=100)],
        sheet_rows=samples.make_upload_rows("departments", [["Toys", "10"]]),
    )
    discovery_pass(feed, ago(hours=43))
    assert (
        site.read("due_prices", "stage"),
        site.read("due_pages", "within_budget"),
    ) == (["az_lowest_offer"], [False])
    assert site.read("listings", "net", "salesrank") == [(6, 0.05)]

    site.run(listings.transfer_source_fields)
    site.run(uploads.import_department_totals)
    discovery_pass(feed, NOW)
    assert site.read("due_prices", "stage") == ["az_comp_price", "az_lowest_offer"]
    assert site.read("due_pages", "within_budget") == [True]
    assert site.read("listings", "net", "salesrank") == [(-3, 0.5)]
    assert site.read("discovery_passes", "as_of") == sorted(
        [ago(hours=hours) for hours in range(44)] * 5
    )


def test_multi_file_backlog_produces_same_logs_as_hourly_passes_over_one_file(
    site, feed
):
    site.put(**PRICED_TABLES)
    responses = [
        make_response(
            n, "offers", samples.offers("A"), n + 0.5, requested_keys=["A", "B"]
        )
        for n in (-1, 1)
    ]
    write_landing_file(feed, "responses", *responses)
    continuous_discovery(feed, [ago(hours=hours) for hours in (2, 1, 0, -1)])
    assert get_worklist_changes(site) == [
        (ago(hours=2), "az_lowest_offer", 0, 0, 0, 1, 1),
        (ago(hours=1), "az_lowest_offer", 2, 1, 1, 0, 0),
        (NOW, "az_comp_price", 0, 0, 0, 1, 1),
        (ago(hours=-1), "az_lowest_offer", 2, 0, 0, 0, 0),
    ]

    (site.root / "backlog").mkdir()
    backlog_feed = replace(
        feed,
        landing=str(site.root / "backlog"),
        target=f"{site.target}-backlog",
        max_files=1,
    )
    for response in (*responses, responses[0]):
        write_landing_file(backlog_feed, "responses", response)
    continuous_discovery(backlog_feed, [ago(hours=2), ago(hours=-1)])
    for name in ("discovery_passes", "open_work", "listings", "listing_stamps"):
        assert_same_rows(
            collect_records(backlog_feed.warehouse().read(name)),
            collect_records(feed.warehouse().read(name)),
        )


def test_replay_produces_same_tables_and_logs_as_hourly_passes(spark, site, feed):
    def make_search(
        response_id: int, hours_ago: float, body: str | None, category: str = "1_2_3"
    ) -> dict:
        return make_response(
            response_id,
            "search",
            body,
            hours_ago,
            crawl_id=f"crawl {category}",
            category_id=category,
        )

    def make_item_match(wm_id: int, *args) -> dict:
        return match(*args) | {"wm_ids": [wm_id]}

    responses = [
        make_response(1, "taxonomy", tree(("1_2_3", "Mugs"), ("1_2_4", "Cups")), 3.6),
        make_search(
            2, 3.5, page(item(1, "1", 10), item(2, "2"), item(9, "no barcode"))
        ),
        match(3, 3.4, product("A")),
        make_response(4, "fees", fees(A=(20, 4)), 3.3, requested_keys=["A"]),
        # Out-of-order events: a quote before its listing, a match before its item, and a crawl before its category.
        make_response(5, "buy_box", make_buy_box_xml(B=7), 3.2, requested_keys=["B"]),
        make_item_match(4, 6, 3.2, product("C")),
        make_search(7, 3.1, page(), "1_2_5"),
        # The matched item rises in price and goes out of stock, another reuses a UPC, and a successful crawl then fails.
        make_search(
            8,
            2.5,
            page(
                item(1, "1", 19, stock="Not available"), item(3, "2"), item(4, "4", 3)
            ),
        ),
        make_search(9, 2.4, None),
        make_item_match(3, 10, 2.3, product("D"), product("E")),
        make_item_match(8, 11, 2.3, product("D"), product("E")),
        make_response(
            12, "taxonomy", tree(("1_2_3", "Beakers"), ("1_2_5", "Jugs")), 1.9
        ),
        make_item_match(4, 13, 1.5, product("B", "Jug", ranks(("toys", 2)))),
        make_response(14, "buy_box", make_buy_box_xml(A=7), 1.5, requested_keys=["A"]),
        make_response(15, "offers", samples.offers("A"), 1.5, requested_keys=["A"]),
        make_search(
            16, 0.5, page(item(2, "2", 8), item(3, "3"), item(4, "4", 5)), "1_2_5"
        ),
    ]
    site.put(responses=[*responses, responses[2]])
    write_landing_file(feed, "responses", *responses)
    for hours in (4, 3, 2, 1, 0):
        discovery_pass(feed, ago(hours=hours))
        assert_same_rows(
            site.read("open_work", "work_list", "work_key", "last_done"),
            get_published_worklists(feed.warehouse()),
        )

    replayed = replay_discovery(spark, site.source, f"{site.target}-replay")
    assert replayed.locations().keys() == feed.warehouse().locations().keys()
    for name in replayed.locations():
        assert_same_rows(
            collect_records(replayed.read(name)),
            collect_records(feed.warehouse().read(name)),
        )
    assert site.read(
        "listings", "asin", "wm_price", "wm_instock", "comp_price", "net"
    ) == [
        ("A", 10, True, 7, 6),
        ("B", 3, True, None, None),
        ("C", None, None, None, None),
    ]
    assert (site.read("due_matches", "wm_id"), site.read("candidates", "wm_price")) == (
        [2],
        [1, 1],
    )
    assert site.read("taxonomy", "full_id", "active", "success", "last_searched") == [
        ("1_2_3", True, "no_data_returned_from_api", ago(hours=3.5)),
        ("1_2_4", False, None, None),
        ("1_2_5", True, "totalResults_value_is_0", ago(hours=0.5)),
    ]
    assert (ago(hours=1), "az_fees", 0, 0, 0, 1, 1) in get_worklist_changes(site)


@pytest.fixture(scope="module")
def replayed(spark, folder, tmp_path_factory) -> Warehouse:
    return replay_discovery(spark, folder, str(tmp_path_factory.mktemp("replayed")))


def test_backlog_results_are_independent_of_batch_boundaries(
    spark, folder, replayed, tmp_path
):
    hours = values(
        replayed.read("discovery_passes").select("as_of").distinct(), "as_of"
    )
    with Warehouse(spark, folder, str(tmp_path)) as warehouse:
        stage_responses(warehouse, warehouse.read("responses"))
        for hour in (hours[-60], hours[-23], hours[-1]):
            run_pass(warehouse, hour, begin_at=hours[0])
            open_work = values(
                warehouse.read("open_work"), "work_list", "work_key", "last_done"
            )
            assert_same_rows(open_work, get_published_worklists(warehouse))
    for name in replayed.locations():
        assert_same_rows(
            collect_records(warehouse.read(name)), collect_records(replayed.read(name))
        )


def test_multi_hour_replay_matches_row_by_row_reference(folder, replayed):
    expected_items, expected_listings = row_by_row.hourly_discovery(
        row_by_row.Tables(folder)
    )
    for name, expected in (
        ("retail_items", expected_items),
        ("listings", expected_listings),
    ):
        columns = [
            column
            for column in replayed.read(name).columns
            if not column.endswith(("_seen", "last_matched"))
        ]
        projected_rows = [
            {column: row.get(column) for column in columns} for row in expected
        ]
        assert_same_rows(
            collect_records(replayed.read(name).select(columns)), projected_rows
        )


def test_replay_materializes_names_only_for_latest_and_matched_states(
    spark, site, monkeypatch
):
    materialized_rows = []
    original_keep = ScratchTables.keep

    def spy_on_keep(*args):
        df = original_keep(*args)
        materialized_rows.extend(map(str, collect_records(df)))
        return df

    monkeypatch.setattr(ScratchTables, "keep", spy_on_keep)
    searches = [
        make_response(n, "search", page(item(1, price=n, name="Teapot")), n)
        for n in range(1, 21)
    ]
    quotes = [
        make_response(20 + n, "fees", fees(A=(30, n)), n, requested_keys=["A"])
        for n in range(1, 10)
    ]
    site.put(
        responses=[*searches, *quotes, match(30, 12, product("A"))],
        retail_items=[dict(wm_id=2, fetched=NOW)],
    )
    replay_discovery(spark, site.source, site.target)
    assert site.read("retail_items", "wm_id", "price", "item_seen.fetched") == [
        (1, 1, ago(hours=1)),
        (2, None, None),
    ]
    assert site.read("listings", "wm_name", "wm_price", "net") == [("Teapot", 12, 17)]
    # Expect two item states, the matched product and the latest listing state.
    assert sum("Teapot" in row for row in materialized_rows) == 4


def test_skewed_key_handling_produces_same_history(
    spark, folder, replayed, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfmargin.operators.joins.MAX_ROWS_PER_KEY", 4)
    skew_warehouse = replay_discovery(spark, folder, str(tmp_path))
    for name in replayed.locations():
        assert_same_rows(
            collect_records(skew_warehouse.read(name)),
            collect_records(replayed.read(name)),
        )


def test_late_snapshots_matches_and_quotes_do_not_overwrite_newer_data(site, feed):
    def make_responses(
        first_id: int, hours_ago: int, leaf_id: str, name: str, rank: int
    ) -> list[dict]:
        return [
            make_response(
                first_id, "taxonomy", tree((leaf_id, name), ("1_2_9", name)), hours_ago
            ),
            match(first_id + 1, hours_ago, product("A", name, ranks(("toys", rank)))),
            match(first_id + 2, hours_ago, product("B", name), product("C", name)),
        ]

    site.put(retail_items=[dict(wm_id=1)])
    write_landing_file(feed, "responses", *make_responses(10, 2, "1_2_3", "current", 1))
    discovery_pass(feed, ago(hours=1))
    write_landing_file(
        feed,
        "responses",
        *make_responses(20, 87, "1_2_4", "outdated", 9),
        make_response(30, "buy_box", make_buy_box_xml(A=7), 80),
    )
    discovery_pass(feed, NOW)

    assert site.read("taxonomy", "full_id", "subcat_name", "active") == [
        ("1_2_3", "current", True),
        ("1_2_4", "outdated", False),
        ("1_2_9", "current", True),
    ]
    assert site.read("listings", "comp_price", "ranks.rank") == [(7, [1])]
    assert all("current" in text for text in site.read("candidates", "item_attribs"))
    assert (
        site.read("retail_items", "last_matched")
        == site.read("listing_stamps", "match_to_az")
        == [ago(hours=2)]
    )


def test_scheduler_starts_at_current_hour_and_sleeps_until_the_next(feed, monkeypatch):
    hours = []
    mock_sleep = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(
        "shelfmargin.streaming.discovery.discovery_pass",
        lambda _, hour: hours.append(hour),
    )
    monkeypatch.setattr("shelfmargin.streaming.discovery.time", Mock(sleep=mock_sleep))
    with pytest.raises(InterruptedError):
        continuous_discovery(feed)
    next_run_at = datetime.now(UTC).replace(tzinfo=None) + timedelta(
        seconds=mock_sleep.call_args.args[0]
    )
    assert hours[0].minute == 0 and abs(
        next_run_at - hours[0] - timedelta(hours=1)
    ) < timedelta(seconds=30)


def test_replay_covers_every_hour_and_carries_open_work_forward(spark, data_root):
    passes = collect_records(
        streams.continuous_discovery(spark, str(data_root / "sf0.001")).orderBy("as_of")
    )
    open_counts = {}
    for row in passes:
        assert row["open_before"] == open_counts.get(row["work_list"], 0)
        assert (
            row["open_after"]
            == row["open_before"] - row["worked_off"] + row["newly_due"]
            >= 0
        )
        open_counts[row["work_list"]] = row["open_after"]
    assert (
        len(passes)
        == 5 * (1 + (passes[-1]["as_of"] - passes[0]["as_of"]).total_seconds() / 3600)
        > 500
    )
    assert len({row["work_list"] for row in passes if row["worked_off"]}) == 5
