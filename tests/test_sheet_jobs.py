import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfmargin.plans import exports, inventory, uploads
from shelfmargin.plans.intake import get_unprocessed_rows
from shelfmargin.sources.sheets import Sheet
from tests import samples
from tests.samples import NOW
from tests.tables import make_df, count_scanned_rows


def test_purchase_uploads_are_atomic_and_idempotent(site):
    def make_purchase_rows(*ids, units="2"):
        return [[purchase_id, "S", "A", "7.0", units] for purchase_id in ids]

    contents = {
        "has a stored id": make_purchase_rows("a", "stored"),
        "has a bad cell": make_purchase_rows("b")
        + make_purchase_rows("c", units="two"),
        "repeats an id": make_purchase_rows("d", "d"),
        "shares ids only with rejected uploads": make_purchase_rows("a", "b", "d", "e"),
        "loses an id to the one before": make_purchase_rows("e", "f"),
        "loses an id to an upload that lost": make_purchase_rows("f"),
        "has a blank id": make_purchase_rows("g", ""),
    }
    site.put(
        purchases=[dict(purchase_id="stored")],
        sheet_rows=samples.make_upload_rows("purchased", *contents.values()),
    )
    for _ in range(2):
        site.run(uploads.import_purchases)
        assert site.read("purchases", "purchase_id") == ["a", "b", "d", "e", "stored"]
        assert site.read("skus", "sku", "wm_id", "enroute", "stock") == [("S", 7, 8, 0)]
        rejected = site.read("rejected_sheet_rows", "upload_id", "reason")
        assert len(rejected) == 11
        assert dict(rejected) == {
            **dict.fromkeys([1, 3, 5, 6], "key_clash"),
            2: "bad_cell",
            7: "bad_cell",
        }


def test_packing_applies_each_row_once_across_reruns(site):
    packing = [["P", "1", "2", "", "1/30/2024", "", "S", "TRUE"]]
    invalid_upload = [*packing, ["P", "1", "2", "", "last week"]]
    site.put(
        purchases=[dict(purchase_id="P", packed=10, notes="old")], skus=[dict(sku="S")]
    )
    for contents, expected_packed in (
        ([packing, invalid_upload], 12),
        ([packing, invalid_upload], 12),
        ([packing, invalid_upload, packing], 14),
    ):
        site.put(sheet_rows=samples.make_upload_rows("packing", *contents))
        site.run(uploads.apply_packing)
        assert site.read("purchases", "packed", "pack_date", "notes") == [
            (expected_packed, date(2024, 1, 30), None)
        ]
    assert site.read("skus", "non_joliet") == [True]
    assert site.read("rejected_sheet_rows", "row_id") == [201, 202]


def test_rerunning_import_does_not_overwrite_later_edit(site):
    receipts = samples.make_upload_rows("receipts", [["P", "5", "", "", "received"]])
    packing = samples.make_upload_rows(
        "packing", [], [["P", "", "1", "", "", "packed"]]
    )
    site.put(purchases=[dict(purchase_id="P")], sheet_rows=receipts + packing)
    for job in (uploads.apply_receipts, uploads.apply_packing, uploads.apply_receipts):
        site.run(job)
    assert site.read("purchases", "received", "packed", "notes", "edited_by_row") == [
        (5, 1, "packed", 201)
    ]


def test_reusing_processed_row_id_with_different_content_raises(site):
    site.put(sheet_rows=samples.make_upload_rows("manual", [["A", "first"]]))
    site.run(uploads.import_review_notes)
    site.put(sheet_rows=samples.make_upload_rows("manual", [["A", "second"]]))
    with pytest.raises(PySparkException, match="Row id 101 was already used"):
        site.run(uploads.import_review_notes)
    assert site.read("review_notes", "notes") == ["first"]


def test_expiry_import_rejects_only_the_malformed_row(site):
    rows = samples.make_upload_rows("expiry", [["P", "7/9/24:3"], ["P", "soon"], ["Q"]])
    site.put(
        purchases=[
            dict(purchase_id=purchase_id, expire=[dict(qty=1)]) for purchase_id in "PQ"
        ],
        sheet_rows=rows,
    )
    site.run(uploads.import_expiry_lots)
    assert site.read("purchases", "purchase_id", "expire") == [
        ("P", [{"date": date(2024, 7, 9), "qty": 3}]),
        ("Q", []),
    ]
    assert site.read("rejected_sheet_rows", "cells", "reason") == [
        (["P", "soon"], "unreadable_lots")
    ]


def test_brands_are_upserted_into_existing_table(site):
    first = [["Acme", "2023-05-01"], ["Brio", "2023-05-01"]]
    second = [["Acme", ""], ["acme", "6/1/2023"]]
    for contents in ([first], [first, second]):
        site.put(sheet_rows=samples.make_upload_rows("brands", *contents))
        site.run(uploads.import_restricted_brands, NOW)
    checked_dates = dict(site.read("restricted_brands", "brand", "checked_date"))
    assert checked_dates == {
        "Acme": NOW.date(),
        "Brio": date(2023, 5, 1),
        "acme": date(2023, 6, 1),
    }


def test_department_totals_update_all_categories_with_matching_name(site):
    existing_rows = [
        ("a", "Toys", 1),
        ("b", "Toys", 2),
        ("c", "Books", 3),
        ("d", "Books", 4),
    ]
    site.put(
        departments=[
            dict(category_id=key, dept_name=name, num_products=size)
            for key, name, size in existing_rows
        ],
        sheet_rows=samples.make_upload_rows(
            "departments", [["Toys", "50"], ["Garden", "60"]]
        ),
    )
    for _ in range(2):
        site.run(uploads.import_department_totals)
        assert site.read("departments", "num_products") == [3, 4, 50, 50]
        assert site.read("department_sizes", "dept_name", "num_products") == [
            ("Books", 4),
            ("Garden", 60),
            ("Toys", 50),
        ]


@pytest.mark.parametrize(
    "job, fee", [(uploads.insert_sheet, 1), (uploads.upsert_sheet, 2)]
)
def test_generic_sheet_import_creates_table_on_first_use(site, job, fee):
    site.put(
        sheet_rows=samples.make_upload_rows(
            "carriers", [["Swift", "1.00"]], [["Swift", "2"]]
        )
    )
    site.run(job, Sheet("carriers", dict(carrier="string", fee="money")), "carriers")
    assert site.read("carriers", "carrier", "fee") == [("Swift", fee)]


def test_rekey_skips_tables_already_containing_new_asin_except_skus(site):
    pairs = [["A", "B"], ["A", "B"], ["C", "D"], ["D", "E"], ["F", "F"], ["G", ""]]
    site.put(
        sheet_rows=samples.make_upload_rows("renames", pairs),
        listings=[dict(asin=asin) for asin in "ABC"],
        listing_stamps=[dict(asin="A")],
        review_notes=[dict(asin="A")],
        purchases=[dict(purchase_id="1", asin="A"), dict(purchase_id="2")],
        skus=[
            dict(sku="1", asin="A", notes="Fragile"),
            dict(sku="2", asin="A"),
            dict(sku="3", asin="B"),
        ],
    )
    for _ in range(2):
        site.run(inventory.rekey_asins)
    asins = [site.read(name, "asin") for name in inventory.TABLES_WITH_ASINS]
    assert asins == [[None, "B"], ["A", "B", "C"], ["B"], ["B"], ["B", "B", "B"]]
    assert site.read("skus", "notes") == [
        None,
        "Fragile. asin changed from A to B",
        "asin changed from A to B",
    ]
    assert site.read("rejected_sheet_rows", "reason") == [
        *["asin_in_another_pair"] * 2,
        "blank_asin",
        "same_asin",
    ]
    assert "candidates" not in site.warehouse().locations()


def test_shortlist_export_is_sorted_by_profit_across_files(site, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sellable = dict(
        wm_instock=True,
        free_ship=True,
        wm_price=0,
        fees_est=0,
        ranks=[dict(category_id="toys", rank=1)],
    )
    listings = [
        dict(
            asin=f"A{n}", my_price=n, az_brand=" ACME" if n == 50 else None, **sellable
        )
        for n in range(51)
    ]
    site.put(
        listings=listings,
        departments=[dict(category_id="toys", dept_name="Toys", num_products=10)],
        sheet_rows=samples.make_upload_rows("brands", [["acme ", "not a date"]]),
    )
    site.run(exports.export_shortlist)
    files = sorted(Path(site.target).glob("shortlist/*/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [(row["position"], row["asin"]) for row in rows] == [
        (str(n), f"A{50 - n}") for n in range(1, 50)
    ]


@pytest.mark.parametrize(
    "copy, key, complaint",
    [
        ("copy", "carrier", "not among"),
        ("copy", "asin", "None in 1 rows"),
        ("copy", "sku", "'S' in 2 rows"),
        ("purchases", None, "existing table"),
        ("skus", None, "existing table"),
    ],
)
def test_copy_table_writes_nothing_when_validation_fails(site, copy, key, complaint):
    site.put(
        purchases=[
            dict(purchase_id="1", sku="S", asin="A"),
            dict(purchase_id="2", sku="S"),
        ]
    )
    with pytest.raises(ValueError, match=complaint):
        site.run(exports.copy_table, "purchases", copy, key=key)
    assert not Path(site.target).exists()


def test_get_unprocessed_rows_scans_only_outcomes_in_row_id_range(spark, site):
    rows = samples.make_upload_rows(
        "receipts", *([[f"p{n}", "1"] for n in range(20)] for _ in range(3))
    )
    for start in (0, 20, 40):
        site.put(sheet_rows=rows[start : start + 20])
        site.run(uploads.apply_receipts)
    unprocessed_df = get_unprocessed_rows(
        site.warehouse(),
        make_df(spark, "sheet_rows", [*rows[40:], rows[-1] | {"row_id": 999}]),
    )
    assert [row.row_id for row in unprocessed_df.collect()] == [
        999
    ] and count_scanned_rows(unprocessed_df) == 20
