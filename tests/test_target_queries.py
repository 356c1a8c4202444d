"""Queries on a target directory reflect its current tables and flag only the changes made by the current run."""

from shelfmargin.plans import inventory as inventory_jobs
from shelfmargin.plans import uploads as upload_jobs
from shelfmargin.queries import exports, freshness, inventory, pricing, uploads
from tests import samples
from tests.samples import NOW, ago
from tests.tables import values


def test_stored_restricted_brand_is_excluded_from_buying_lists(spark, site):
    sellable = dict(wm_instock=True, free_ship=True, wm_price=1, my_price=9, fees_est=1)
    sales_ranks = [dict(category_id="toys", rank=1)]
    site.put(
        listings=[
            dict(asin=brand, az_brand=brand, ranks=sales_ranks, **sellable)
            for brand in ("barred", "free")
        ],
        listing_stamps=[
            dict(asin=brand, az_comp_price=ago(days=9)) for brand in ("barred", "free")
        ],
        departments=[dict(category_id="toys", dept_name="Toys", num_products=100)],
        sheet_rows=samples.make_upload_rows("brands", [["Barred"]]),
    )
    site.run(upload_jobs.import_restricted_brands, NOW)
    site.put(sheet_rows=[])
    for query in (
        exports.export_shortlist,
        pricing.best_buys_by_department,
        freshness.shortlist_recheck_due,
    ):
        assert values(query(spark, site.target), "asin") == ["free"]


def test_edited_and_is_new_flags_reflect_only_current_run(spark, site):
    packing = samples.make_upload_rows("packing", [["packed", None, "1"]])
    site.put(
        purchases=[
            dict(purchase_id=purchase_id, sku="S")
            for purchase_id in ("packed", "received")
        ],
        sheet_rows=packing,
    )
    site.run(upload_jobs.apply_packing)
    site.run(inventory_jobs.update_skus)
    site.put(
        sheet_rows=packing
        + samples.make_upload_rows("receipts", [], [["received", "1"]])
    )

    edited_flags = values(
        uploads.apply_receipts(spark, site.target), "purchase_id", "edited"
    )
    assert edited_flags == [("packed", False), ("received", True)]
    assert values(uploads.import_expiry_lots(spark, site.target), "edited") == [
        False,
        False,
    ]
    assert values(inventory.update_skus(spark, site.target), "sku", "is_new") == [
        ("S", False)
    ]
