from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfmargin.plans.catalog import load_lookups
from shelfmargin.plans.listings import transfer_source_fields
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming.aggregates import stream_fee_readiness, stream_usage
from shelfmargin.streaming.landing import Feed, backfill
from shelfmargin.streaming.merges import stream_catalog, stream_listing_profit
from tests.samples import NOW, ago, make_buy_box_xml, fees, item, page, make_response
from tests.tables import write_landing_file


def catch_up(stream, feed: Feed) -> None:
    stream(feed).awaitTermination()


def fail_after_first_commit(stream, feed: Feed, monkeypatch) -> None:
    """Fail after the table commit but before Spark's checkpoint commit, so the batch is replayed on restart."""
    original_commit = Warehouse.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Warehouse, "commit", commit_then_fail)
        catch_up(stream, feed)


def test_late_pages_do_not_overwrite_newer_data_and_duplicate_flags_track_upcs(
    site, feed, monkeypatch
):
    barcodes = {1: "1", 2: "1", 3: "3", 4: "4"}
    site.put(
        retail_items=[
            dict(wm_id=n, upc=upc.zfill(12), fetched=ago(hours=9), path="old")
            for n, upc in barcodes.items()
        ]
    )
    catch_up(stream_catalog, feed)
    assert site.read("retail_items", "wm_id", "dup") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]

    latest_response = make_response(1, "search", page(item(1, "3", 5), item(9, "x")), 1)
    write_landing_file(
        feed, "responses", latest_response, make_response(2, "search", None)
    )
    fail_after_first_commit(stream_catalog, feed, monkeypatch)
    late_response = make_response(
        3, "search", page(item(1, "1", 6)), 5, category_id="late"
    )
    stale_response = make_response(
        4, "search", page(item(4, "1", 7)), 10, category_id="outdated"
    )
    write_landing_file(feed, "responses", late_response, stale_response)
    catch_up(stream_catalog, feed)

    assert site.read("retail_items", "wm_id", "price", "path", "dup") == [
        (1, 5, "late", True),
        (2, None, "old", False),
        (3, None, "old", True),
        (4, None, "old", False),
    ]
    assert (
        site.read("failed_responses", "response_id"),
        site.read("rejected_items", "wm_id"),
    ) == ([2], [9])


def test_profit_uses_latest_quote_per_kind_regardless_of_arrival_order(site, feed):
    site.put(
        listings=[
            dict(asin=asin, wm_price=10, my_price=20, fees_est=5) for asin in "AB"
        ]
    )
    write_landing_file(
        feed, "responses", make_response(2, "fees", fees(A=(30, 6), X=(1, 1)), 1)
    )
    catch_up(stream_listing_profit, feed)
    assert site.read("listings", "asin", "net") == [("A", 14), ("B", 5)]

    write_landing_file(feed, "responses", make_response(1, "fees", fees(A=(99, 9)), 1))
    write_landing_file(
        feed,
        "responses",
        make_response(3, "fees", fees(A=(98, 9)), 2),
        make_response(4, "buy_box", make_buy_box_xml(A=31), 9),
    )
    catch_up(stream_listing_profit, replace(feed, max_files=1))
    assert site.read("listings", "asin", "comp_price", "net") == [
        ("A", 31, 14),
        ("B", None, 5),
    ]


def make_search_call(call_id: int, **age: float) -> dict:
    return dict(call_id=call_id, ts=ago(**age), call_type="search", num_queries=2)


def test_usage_includes_late_calls_and_deduplicates_across_restart(
    site, feed, monkeypatch
):
    write_landing_file(
        feed, "api_calls", make_search_call(1, minutes=5), make_search_call(2, days=9)
    )
    fail_after_first_commit(stream_usage, feed, monkeypatch)
    write_landing_file(
        feed,
        "api_calls",
        make_search_call(1, minutes=5),
        make_search_call(3, minutes=1),
        make_search_call(4, days=9),
    )
    catch_up(stream_usage, feed)
    assert site.read("live_usage", "bucket", "num_queries", "entries") == [
        (ago(days=9), 4, 2),
        (ago(minutes=5), 4, 2),
    ]


def test_backfill_reads_multi_file_log_in_place(spark, site):
    log_dir = site.root / "logs" / "api_calls.parquet"
    log_dir.mkdir(parents=True)
    for call_id in (1, 2, 2, 3):
        write_landing_file(
            Feed(spark, str(log_dir), site.source, site.target),
            "api_calls",
            make_search_call(call_id, minutes=5),
        )
    backfill(
        spark, str(log_dir.parent), site.target, "api_calls", stream_usage, batches=2
    )
    assert site.read("live_usage", "entries") == [3]
    assert len(list(Path(site.target, "live_usage").iterdir())) == 2


def test_listing_is_ready_after_price_updates_until_fee_quote(site, feed):
    steps = [
        ("az_comp_price", 3, False),
        ("az_lowest_offer", 2, True),
        ("az_fees", 3, False),
        ("az_fees", 9, False),
    ]
    for event_id, (stage, hours, expected_ready) in enumerate(steps):
        write_landing_file(
            feed,
            "stamp_events",
            dict(event_id=event_id, asin="A", stage=stage, ts=ago(hours=hours)),
        )
        catch_up(stream_fee_readiness, feed)
        assert site.read("fee_readiness", "ready") == [expected_ready]


def test_state_is_stored_in_rocksdb_and_recovered_after_restart(
    site, feed, monkeypatch
):
    write_landing_file(
        feed, "stamp_events", dict(event_id=1, asin="A", stage="az_comp_price", ts=NOW)
    )
    fail_after_first_commit(stream_fee_readiness, feed, monkeypatch)
    write_landing_file(
        feed,
        "stamp_events",
        dict(event_id=2, asin="A", stage="az_lowest_offer", ts=ago(days=400)),
    )
    query = stream_fee_readiness(feed)
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert site.read("fee_readiness", "ready") == [True]


@pytest.mark.parametrize(
    "stream, pushed",
    [
        (stream_catalog, "EqualTo(kind,search)"),
        (stream_listing_profit, "In(kind, [buy_box,"),
    ],
)
def test_kind_filter_is_pushed_down_to_file_scan(feed, capsys, stream, pushed):
    write_landing_file(feed, "responses", make_response(1, "report", "sku"))
    query = stream(feed)
    query.awaitTermination()
    query.explain()
    assert pushed in capsys.readouterr().out


def test_profit_reflects_cost_updated_by_another_job_between_batches(site, feed):
    site.put(
        listings=[
            dict(asin=asin, wm_id=n, wm_price=10, my_price=20, fees_est=4)
            for n, asin in enumerate("AB")
        ],
        retail_items=[dict(wm_id=1, price=19)],
    )
    catch_up(stream_listing_profit, feed)
    site.run(transfer_source_fields)
    assert site.read("listings", "asin", "net") == [("A", 6), ("B", -3)]
    write_landing_file(feed, "responses", make_response(1, "fees", fees(A=(30, 6))))
    catch_up(stream_listing_profit, feed)
    assert site.read("listings", "asin", "net") == [("A", 14), ("B", -3)]


def test_duplicate_flags_reflect_upc_loaded_by_lookup_between_batches(site, feed):
    site.put(
        retail_items=[dict(wm_id=1, upc="7")],
        responses=[make_response(1, "lookup", page(item(2, "7")))],
    )
    catch_up(stream_catalog, feed)
    site.run(load_lookups)
    assert site.read("retail_items", "dup") == [True, True]
    write_landing_file(
        feed, "responses", make_response(2, "search", page(item(3, "3")))
    )
    catch_up(stream_catalog, feed)
    assert site.read("retail_items", "wm_id", "dup") == [
        (1, True),
        (2, True),
        (3, False),
    ]
