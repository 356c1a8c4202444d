import os

import pytest

from shelfmargin.cli import main
from tests.samples import NOW
from tests.tables import values


def run(site, command: str, *options: str) -> None:
    main([command, "--source", site.source, "--target", site.target, *options])


def test_job_filters_by_key_list_and_prints_table_location(site, capsys):
    site.put(
        listings=[dict(asin=asin, my_price=9, wm_price=2, fees_est=3) for asin in "AB"]
    )
    run(site, "compute_net_profit", "--asins", "B")
    assert site.read("listings", "asin", "net") == [("A", None), ("B", 4)]
    assert capsys.readouterr().out.startswith(f"listings\tfile:{site.target}/listings/")


def test_query_reads_current_target_tables_without_modifying_them(spark, site, capsys):
    site.put(
        listings=[dict(asin="A", comp_price=9, wm_price=2, fees_est=3)],
        skus=[dict(sku="from the source")],
    )
    run(site, "set_target_prices")
    locations_before = site.warehouse().locations()
    main(["query", "net_profit", site.target, "--output", str(site.root / "result")])
    assert values(spark.read.parquet(str(site.root / "result")), "net") == [4]
    assert site.warehouse().locations() == locations_before
    main(["query", "active_skus", site.target])
    assert "from the source" in capsys.readouterr().out


def test_export_shortlist_applies_threshold_options(site):
    sellable_fields = dict(
        wm_instock=True,
        free_ship=True,
        wm_price=0,
        fees_est=0,
        ranks=[dict(category_id="toys", rank=5)],
    )
    site.put(
        listings=[
            dict(asin=f"A{price}", my_price=price, **sellable_fields)
            for price in (2, 3)
        ],
        departments=[dict(category_id="toys", dept_name="Toys", num_products=10)],
    )
    run(site, "export_shortlist", "--min-net", "2.50", "--max-salesrank", "0.5")
    assert site.read("shortlist", "asin") == ["A3"]


def test_exported_sheet_can_be_edited_and_imported(site):
    site.put(
        taxonomy=[
            dict(
                full_id=full_id,
                subcat_name="Mugs,\ncups",
                include=1,
                active=full_id != "C",
            )
            for full_id in "ABC"
        ]
    )
    run(
        site,
        "export_sheet",
        "--table",
        "taxonomy",
        "--columns",
        "subcat_name",
        "include",
        "full_id",
        "--where",
        "active",
    )
    (exported_path,) = site.root.glob("target/taxonomy_sheet/*/*.csv")
    edited_path = site.root / "edited.csv"
    edited_path.write_text(
        exported_path.read_text() + ",0,B\n,,D\n", newline="\r\n", encoding="utf-8-sig"
    )
    run(site, "import_taxonomy_edits", "--csv", str(edited_path), "500")
    assert site.read("taxonomy", "full_id", "include") == [
        ("A", 1),
        ("B", 0),
        ("C", 1),
        ("D", None),
    ]
    assert site.read("sheet_outcomes", "row_id") == [500, 501, 502, 503]


def test_stream_with_catch_up_processes_available_data_and_stops(spark, site):
    site.put(api_calls=[dict(call_id=1, ts=NOW, call_type="search", num_queries=3)])
    landing_dir = str(site.root / "landing")
    site.warehouse().read("api_calls").write.parquet(landing_dir)
    run(site, "stream_usage", "--landing", landing_dir, "--catch-up")
    assert site.read("live_usage", "num_queries") == [3]


def test_job_exits_when_required_timestamp_is_missing(site):
    with pytest.raises(SystemExit):
        run(site, "discovery_cycle")


def test_markups_with_and_without_buy_box_are_configured_separately(site):
    site.put(
        listings=[
            dict(asin="boxed", comp_price=99, lowest_merch=10),
            dict(asin="unboxed", lowest_merch=10),
        ]
    )
    run(site, "set_target_prices", "--box-markup", "1.05", "--no-box-markup", "1.3")
    assert site.read("listings", "asin", "my_price") == [
        ("boxed", 10.5),
        ("unboxed", 13),
    ]


def test_stock_audit_uses_per_file_headers_across_splits_and_keeps_latest_row(
    site, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    site.put(skus=[dict(sku=sku, available=99) for sku in "ABC"])
    reports = {
        "newer.tsv": "quantity\tsku\r\n"
        + "".join(f"{quantity}\tA\r\n\r\n" for quantity in range(100)),
        "older.tsv": 'sku\tnote\tquantity\nA\t\t1\nB\t"\t2\nX',
    }
    (site.root / "reports").mkdir()
    for age_seconds, (filename, text) in enumerate(reports.items()):
        (site.root / "reports" / filename).write_bytes(text.encode("utf-8-sig"))
        os.utime(site.root / "reports" / filename, (0, 10**9 - age_seconds))
    run(site, "audit_stock_reports", "--report-files", str(site.root / "reports"))
    assert site.read("stock_audit", "sku", "quantity_gap", "finding") == [
        ("A", 0, None),
        ("B", -97, "quantity_differs"),
        ("C", None, "not_reported"),
        ("X", None, "unknown_sku"),
    ]


def test_ledger_cycle_applies_rows_in_entry_order_and_is_idempotent(site):
    sheet_entries = [
        ("packing", ["P", None, "9", None, None, None, "S", "true"]),
        ("purchased", ["P", "S", None, None, "5"]),
        ("packing", ["P", None, "1", "1"]),
        ("receipts", ["P", "4", None, None, "last"]),
    ]
    site.put(
        sheet_rows=[
            dict(row_id=n, upload_id=n, sheet=sheet, cells=row)
            for n, (sheet, row) in enumerate(sheet_entries)
        ]
    )
    for _ in range(2):
        run(site, "ledger_cycle")
        assert site.read("purchases", "packed", "lost", "notes") == [(1, None, "last")]
        assert site.read("skus", "sku", "non_joliet", "enroute", "stock") == [
            ("S", None, 1, 3)
        ]
