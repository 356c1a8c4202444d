"""Tests that the cost per load stays bounded over months of loads without manual compaction."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from shelfmargin.operators.merge import upsert
from shelfmargin.plans.catalog import merge_items, record_crawls
from shelfmargin.plans.intake import archive_responses
from shelfmargin.sources import log_folders
from shelfmargin.sources.buckets import NUM_BUCKETS_CONFIG_KEY, MAX_SPLITS
from shelfmargin.sources.files import Folder
from shelfmargin.sources.log_folders import (
    select_folders_to_compact,
    day_of,
    get_compaction_suffix,
)
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming.aggregates import stream_usage
from tests.samples import ago, item, page, make_response
from tests.tables import make_df, write_landing_file
from tests.test_streaming import catch_up, make_search_call, fail_after_first_commit

SPLIT_BYTES = 100_000


@pytest.fixture
def fold_pairs(monkeypatch):
    monkeypatch.setattr(log_folders, "FOLD_AT", 2)


def count_folders_by_day(site, table_name: str) -> list[int]:
    return sorted(
        Counter(map(day_of, site.warehouse().locations()[table_name])).values()
    )


def test_compaction_bounds_folder_count_and_write_amplification_for_per_minute_loads():
    loads_by_folder = {}
    max_folders = 0
    write_counts = Counter()
    for minute in range(24 * 60):
        loads_by_folder[f"{minute}/day=today"] = [minute]
        write_counts[minute] += 1
        while folders_to_compact := select_folders_to_compact(loads_by_folder):
            compacted_loads = [
                load
                for folder in folders_to_compact
                for load in loads_by_folder.pop(folder)
            ]
            loads_by_folder[
                f"{minute}{get_compaction_suffix(folders_to_compact)}/day=today"
            ] = compacted_loads
            write_counts.update(compacted_loads)
        max_folders = max(max_folders, len(loads_by_folder))
    assert sorted(load for loads in loads_by_folder.values() for load in loads) == list(
        range(24 * 60)
    )
    assert max_folders <= 35 and max(write_counts.values()) == 3


def test_day_partitions_are_compacted_independently_without_losing_or_duplicating_rows(
    spark, site, fold_pairs
):
    def make_calls_df(*calls: tuple):
        return make_df(
            spark, "api_calls", [dict(call_id=call_id, ts=ts) for call_id, ts in calls]
        )

    site.run(
        Warehouse.log,
        "counted_calls",
        make_calls_df((0, ago(days=1)), (1, ago(days=5)), (2, None)),
    )
    (untouched_path,) = (
        path
        for path in site.warehouse().locations()["counted_calls"]
        if str(ago(days=5).date()) in path
    )
    site.run(
        Warehouse.log,
        "counted_calls",
        make_calls_df((3, ago(days=1)), (4, None), (2, None)),
    )
    for call_id, expected in ((5, [1, 1, 2]), (6, [1, 1, 1])):
        site.run(
            Warehouse.log,
            "counted_calls",
            make_calls_df((call_id, ago(days=1)), (0, ago(days=1))),
        )
        assert count_folders_by_day(site, "counted_calls") == expected
    assert untouched_path in site.warehouse().locations()["counted_calls"]
    assert site.read("counted_calls", "call_id") == list(range(7))
    unseen_df = site.warehouse().unseen(
        "counted_calls", make_calls_df((3, ago(days=1)))
    )
    assert (
        unseen_df.isEmpty()
        and len({Path(file).parent for file in unseen_df.inputFiles()}) == 1
    )


def test_stream_counts_calls_exactly_once_across_failed_compaction_and_restart(
    site, feed, fold_pairs, monkeypatch
):
    write_landing_file(feed, "api_calls", make_search_call(1, minutes=5))
    catch_up(stream_usage, feed)
    write_landing_file(feed, "api_calls", make_search_call(2, minutes=5))
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="not callable"
    ):
        patched.setattr(Warehouse, "_fold", None)
        catch_up(stream_usage, feed)
    assert (
        site.read("streamed_calls", "call_id")
        == site.read("live_usage", "entries")
        == [1]
    )
    fail_after_first_commit(stream_usage, feed, monkeypatch)
    write_landing_file(feed, "api_calls", make_search_call(1, minutes=5))
    catch_up(stream_usage, feed)
    assert (
        site.read("live_usage", "entries"),
        count_folders_by_day(site, "streamed_calls"),
    ) == ([2], [1])


def test_compaction_preserves_crawl_attempt_counts_and_skips_response_archive(
    site, fold_pairs
):
    for response_id, crawl_id in enumerate("abca"):
        site.put(
            responses=[
                make_response(
                    response_id,
                    "search",
                    page(item(1)),
                    1,
                    crawl_id=crawl_id,
                    category_id="1_2_3",
                )
            ]
        )
        with site.warehouse() as warehouse:
            record_crawls(warehouse)
            archive_responses(warehouse)
    folders = site.warehouse().locations()
    assert [
        len(folders[name])
        for name in ("crawl_attempts", "crawl_days", "response_archive")
    ] == [1, 1, 4]
    assert (
        site.read("crawl_days", "crawl_id"),
        site.read("crawl_usage", "num_queries"),
    ) == (list("abc"), [4])


def add_items(site, ids: range) -> list[int]:
    """Upsert items of about 140 bytes each, two per UPC, and return the size in bytes of each bucket written."""
    existing_paths = set(site.warehouse().locations().get("retail_items", ()))
    columns = "id AS wm_id", "string(id div 2) AS upc", "sha2(string(id), 512) AS name"
    items_df = site.spark.range(ids.start, ids.stop).selectExpr(*columns)
    site.run(
        merge_items, partial(upsert, key="wm_id", columns=["upc", "name"]), items_df
    )
    return [
        Folder(site.spark, path).num_bytes()
        for path in set(site.warehouse().locations()["retail_items"]) - existing_paths
    ]


def test_merges_rebucket_a_growing_table_and_preserve_its_summary(
    spark, site, settings, monkeypatch
):
    settings(
        {
            NUM_BUCKETS_CONFIG_KEY: "",
            "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        }
    )
    num_cores = spark.sparkContext.defaultParallelism
    last_id = 2000 * num_cores
    assert len(add_items(site, range(100 * num_cores))) == num_cores
    monkeypatch.setattr("shelfmargin.plans.catalog.store_catalogue", None)
    assert len(add_items(site, range(100 * num_cores, last_id + 1))) > 2 * num_cores
    (rewritten_bytes,) = add_items(site, range(7, 8))
    assert rewritten_bytes < MAX_SPLITS * SPLIT_BYTES
    assert site.read("retail_items", "wm_id", "dup") == [
        (wm_id, wm_id != last_id) for wm_id in range(last_id + 1)
    ]
    assert len(add_items(site, range(last_id + 1, last_id + 2))) <= 2
    assert site.read("retail_items", "dup") == [True] * (last_id + 2)


@pytest.mark.parametrize(
    "limit", [NUM_BUCKETS_CONFIG_KEY, "spark.sql.sources.bucketing.maxBuckets"]
)
def test_bucket_count_does_not_exceed_configured_limit(site, settings, limit):
    settings(
        {
            NUM_BUCKETS_CONFIG_KEY: "",
            "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        }
        | {limit: "2"}
    )
    assert len(add_items(site, range(5000))) == 2
    (rewritten_bytes,) = add_items(site, range(7, 8))
    assert rewritten_bytes > MAX_SPLITS * SPLIT_BYTES
