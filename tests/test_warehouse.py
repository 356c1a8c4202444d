from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shelfmargin.plans.intake import compact_table
from shelfmargin.sources.manifest import ConcurrentChangeError
from shelfmargin.sources.scratch import get_checkpoint_dir
from shelfmargin.sources.warehouse import Warehouse
from tests.samples import ago
from tests.tables import (
    assert_same_rows,
    make_df,
    collect_records,
    count_scanned_rows,
    values,
)


def brands(spark, *names):
    return make_df(spark, "restricted_brands", [dict(brand=name) for name in names])


def test_read_falls_back_from_target_to_source_to_empty_table(spark, site):
    site.put(skus=[dict(sku="A")])
    assert (site.read("skus", "sku"), site.read("restricted_brands", "brand")) == (
        ["A"],
        [],
    )
    with site.warehouse() as warehouse:
        warehouse.replace("skus", warehouse.read("skus").withColumn("sku", lit("B")))
        assert values(warehouse.read("skus"), "sku") == ["B"]
        warehouse.settle()
        assert site.read("skus", "sku") == ["A"]
    assert site.read("skus", "sku") == ["B"]
    assert values(spark.read.parquet(f"{site.source}/skus.parquet"), "sku") == ["A"]


def test_failed_write_leaves_all_tables_unchanged(spark, site):
    site.put(skus=[dict(sku="A")])
    with pytest.raises(PySparkException), site.warehouse() as warehouse:
        warehouse.replace("restricted_brands", brands(spark, "new"))
        warehouse.replace(
            "skus",
            warehouse.read("skus").withColumn(
                "sku", raise_error("stop").cast("string")
            ),
        )
    assert (site.read("skus", "sku"), site.read("restricted_brands", "brand")) == (
        ["A"],
        [],
    )


def test_log_deduplicates_by_key(spark, site):
    for names in (["a", "a", "b"], ["b", "c"]):
        with site.warehouse() as warehouse:
            warehouse.log("restricted_brands", brands(spark, *names))
            warehouse.log("restricted_brands", brands(spark, "a", "d"))
    assert site.read("restricted_brands", "brand") == ["a", "b", "c", "d"]


def test_append_and_compaction_preserve_existing_rows(spark, site):
    site.put(restricted_brands=[dict(brand="start")])
    for num_folders, name in enumerate("abc", 1):
        site.run(Warehouse.append, "restricted_brands", brands(spark, name))
        assert len(site.warehouse().locations()["restricted_brands"]) == num_folders
    site.run(compact_table, "restricted_brands")
    assert len(site.warehouse().locations()["restricted_brands"]) == 1
    assert site.read("restricted_brands", "brand") == ["a", "b", "c", "start"]


def test_incremental_load_scan_size_is_constant_as_history_grows(spark, site):
    def make_calls_df(days: range):
        rows = [
            dict(call_id=9 * day + n, ts=ago(days=day))
            for day in days
            for n in range(5)
        ]
        return make_df(spark, "api_calls", rows)

    for days in (range(1, 3), range(3, 21)):
        site.run(Warehouse.log, "counted_calls", make_calls_df(days))
        new_calls_df = site.warehouse().unseen("counted_calls", make_calls_df(range(2)))
        assert sorted(row.call_id for row in new_calls_df.collect()) == list(range(5))
        assert count_scanned_rows(new_calls_df) == 5
        assert {Path(file).parent.name for file in new_calls_df.inputFiles()} == {
            f"day={ago(days=1).date()}"
        }


def test_incremental_load_does_not_list_unrelated_day_partitions(spark, site):
    for call_id, timestamp in enumerate((ago(days=1), None, ago(days=2))):
        site.run(
            Warehouse.log,
            "counted_calls",
            make_df(spark, "api_calls", [dict(call_id=call_id, ts=timestamp)]),
        )
    other_day_dir = Path(
        urlparse(site.warehouse().locations()["counted_calls"][0]).path
    )
    moved_dir = other_day_dir.rename(site.root / "hidden")
    incoming_calls = [
        dict(call_id=1),
        dict(call_id=2, ts=ago(days=2)),
        dict(call_id=3, ts=ago(days=2)),
    ]
    site.run(
        Warehouse.log, "counted_calls", make_df(spark, "api_calls", incoming_calls)
    )
    moved_dir.rename(other_day_dir)
    assert site.read("counted_calls", "call_id") == [0, 1, 2, 3]


def test_concurrent_writes_conflict_only_on_same_table(spark, site):
    first = site.warehouse()
    second = site.warehouse()
    third = site.warehouse()
    with first:
        first.replace("restricted_brands", brands(spark, "first"))
    with second:
        second.replace("skus", make_df(spark, "skus", [dict(sku="second")]))
    with pytest.raises(ConcurrentChangeError), third:
        third.replace("restricted_brands", brands(spark, "third"))
    assert (site.read("restricted_brands", "brand"), site.read("skus", "sku")) == (
        ["first"],
        ["second"],
    )


def test_export_overwrites_previous_sheet_and_preserves_special_characters(spark, site):
    texts = [
        "a,b",
        'say "x"',
        '"',
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "\r",
        "back\\slash\\",
        "#1",
        "é😀",
        None,
    ]
    rows = [
        dict(text=text, at=datetime(2024, 1, 2, 3, 4, 5, n))
        for n, text in enumerate(texts)
    ]
    rows.append(dict(text=None, at=None))
    site.run(Warehouse.export, "sheet", brands(spark, "earlier"))
    site.run(
        Warehouse.export, "sheet", make_df(spark, "text string, at timestamp_ntz", rows)
    )
    assert_same_rows(collect_records(site.warehouse().read("sheet")), rows)


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark, site):
    with site.warehouse() as warehouse:
        intermediate_file = Path(
            urlparse(warehouse.keep(spark.range(3)).inputFiles()[0]).path
        )
        assert (
            intermediate_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and intermediate_file.exists()
        )
    assert not intermediate_file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_nonexistent_source_path_raises(spark, site):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{site.source}-typo", site.target)
