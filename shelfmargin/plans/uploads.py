"""Jobs that apply uploaded worksheets to the stored tables.

Except for ``ledger_cycle``, a sheet is reduced to one change per key, and only the buckets of those keys are rewritten.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfmargin.operators import inventory, ledger
from shelfmargin.operators.merge import apply_updates, latest_per_key, upsert
from shelfmargin.plans.intake import ingest_uploads
from shelfmargin.plans.inventory import merge_purchases, store_skus
from shelfmargin.plans.listings import compute_sales_ranks
from shelfmargin.schemas import TABLES
from shelfmargin.sources import sheets
from shelfmargin.sources.sheets import Sheet, read_sheet
from shelfmargin.sources.warehouse import Warehouse


def upsert_sheet(warehouse: Warehouse, sheet: Sheet, table: str) -> None:
    """Upsert a sheet into a table, keyed on the sheet's first column. Create the table if it does not exist."""
    table_columns = _read_or_create_table(warehouse, sheet, table).columns
    rows = ingest_uploads(warehouse, replace(sheet, key_required=True)).select(
        "row_id", *sheet.columns
    )
    columns = [name for name in ("row_id", *sheet.values) if name in table_columns]
    merge_fn = partial(upsert, key=sheet.key, columns=columns)
    changes = latest_per_key(rows, sheet.key, "row_id")
    if _shares_key(sheet, table):
        warehouse.merge(table, merge_fn, changes)
        warehouse.void_summaries(table)
    else:
        warehouse.update(table, lambda existing: merge_fn(existing, changes))


def insert_sheet(warehouse: Warehouse, sheet: Sheet, table: str) -> None:
    """Insert a sheet into a table, creating the table if needed. A key conflict rejects the whole upload."""
    empty_df = _read_or_create_table(warehouse, sheet, table).limit(0)
    warehouse.append(
        table,
        empty_df.unionByName(
            _ingest_inserts(warehouse, sheet, table), allowMissingColumns=True
        ),
    )


def import_purchases(warehouse: Warehouse) -> None:
    """Insert purchase sheets into the ledger, then update the SKUs and their balances."""
    new_purchases = _ingest_inserts(warehouse, sheets.PURCHASED, "purchases")
    merge_purchases(
        warehouse, partial(upsert, key="purchase_id"), new_purchases, inserts=True
    )


def apply_receipts(warehouse: Warehouse) -> None:
    """Overwrite the ledger's received, cancelled and lost units and notes from receiving sheets."""
    rows = latest_per_key(
        ingest_uploads(warehouse, sheets.RECEIPTS), "purchase_id", "row_id"
    )
    merge_purchases(
        warehouse, partial(ledger.edit_purchases, columns=sheets.RECEIPTS.values), rows
    )


def apply_packing(warehouse: Warehouse) -> None:
    """Add packed units to the ledger and set the SKUs' routing flag from packing sheets."""
    rows = ingest_uploads(warehouse, sheets.PACKING)
    _edit_skus(warehouse, rows, ["non_joliet"])
    merge_purchases(warehouse, ledger.apply_packing, ledger.packing_per_purchase(rows))


def apply_flag_edits(warehouse: Warehouse) -> None:
    """Overwrite the SKUs' handling flags from flag sheets."""
    _edit_skus(warehouse, ingest_uploads(warehouse, sheets.FLAGS), sheets.FLAGS.values)


def import_expiry_lots(warehouse: Warehouse) -> None:
    """Replace the purchases' expiry lots with those entered in expiry sheets."""
    rows = latest_per_key(
        ingest_uploads(warehouse, sheets.EXPIRY, ledger.expiry_lots),
        "purchase_id",
        "row_id",
    )
    warehouse.merge(
        "purchases", partial(ledger.edit_purchases, columns=["expire"]), rows
    )


def ledger_cycle(warehouse: Warehouse) -> None:
    """Apply all new purchase, receiving, packing, expiry and flag sheets together, in entry order.

    Each sheet is validated as in its standalone job. A new purchase registers its SKU immediately, and an edit applies
    only to a purchase or SKU that already exists at that point. Balances are computed from the final ledger.
    """
    existing = warehouse.read("purchases")

    def ingest_sheet(
        sheet: Sheet, *columns: str, validate: Callable = sheets.screen_uploads
    ) -> DataFrame:
        return ingest_uploads(warehouse, sheet, validate).select(
            "row_id", sheet.key, *(columns or sheet.values)
        )

    new_purchases = ingest_sheet(
        sheets.PURCHASED,
        validate=partial(ledger.screen_inserts, stored=existing, key="purchase_id"),
    )
    receipts, packing, flags = map(
        ingest_sheet, (sheets.RECEIPTS, sheets.PACKING, sheets.FLAGS)
    )
    lots = ingest_sheet(sheets.EXPIRY, "expire", validate=ledger.expiry_lots)

    purchases = existing.unionByName(
        new_purchases.withColumnRenamed("row_id", "created_by"),
        allowMissingColumns=True,
    )
    edits = [
        rows.withColumn("edited_by_row", col("row_id"))
        for rows in (receipts, packing.drop("sku", "non_joliet"), lots)
    ]
    warehouse.replace(
        "purchases",
        ledger.replay_edits(
            purchases, "purchase_id", edits, summed={"packed": "packing"}
        ),
    )
    warehouse.settle()

    skus = inventory.register_entered_skus(
        inventory.register_skus(warehouse.read("skus"), existing), new_purchases
    )
    store_skus(
        warehouse,
        ledger.replay_edits(
            skus, "sku", [flags, packing.select("row_id", "sku", "non_joliet")]
        ),
    )


def import_review_notes(warehouse: Warehouse) -> None:
    """Upsert the notes from manual listing reviews."""
    upsert_sheet(warehouse, sheets.REVIEW_NOTES, "review_notes")


def import_restricted_brands(warehouse: Warehouse, as_of: datetime) -> None:
    """Upsert the restricted brands, defaulting a null ``checked_date`` to the run date."""
    upsert_sheet(warehouse, sheets.BRANDS, "restricted_brands")
    checked_date = coalesce("checked_date", lit(as_of.date().isoformat()).cast("date"))
    warehouse.replace(
        "restricted_brands",
        warehouse.read("restricted_brands").withColumn("checked_date", checked_date),
    )


def import_taxonomy_edits(warehouse: Warehouse) -> None:
    """Upsert the selection of categories to crawl."""
    upsert_sheet(warehouse, sheets.CRAWL_CHOICES, "taxonomy")


def import_department_totals(warehouse: Warehouse) -> None:
    """Upsert department sizes by name, propagate them to ``departments`` and recompute the sales ranks.

    ``department_sizes`` also retains names that are not yet mapped to a sales rank category.
    """
    rows = ingest_uploads(warehouse, sheets.DEPARTMENT_SIZES)
    departments = warehouse.read("departments")
    mapped_sizes = departments.groupBy("dept_name").agg(
        F.max("num_products").alias("num_products")
    )
    existing_sizes = upsert(
        warehouse.read("department_sizes"), mapped_sizes, "dept_name", ["num_products"]
    )
    warehouse.replace(
        "department_sizes",
        upsert(existing_sizes, rows, "dept_name", ["num_products"], order="row_id"),
    )
    warehouse.replace(
        "departments",
        apply_updates(departments, rows, "dept_name", ["num_products"], order="row_id"),
    )
    warehouse.settle()
    compute_sales_ranks(warehouse)


def _edit_skus(warehouse: Warehouse, rows: DataFrame, columns: Sequence[str]) -> None:
    changes = latest_per_key(rows.select("sku", "row_id", *columns), "sku", "row_id")
    warehouse.merge("skus", partial(apply_updates, key="sku", columns=columns), changes)


def _ingest_inserts(warehouse: Warehouse, sheet: Sheet, table: str) -> DataFrame:
    def validate_inserts(rows: DataFrame) -> DataFrame:
        existing = (
            warehouse.holding(table, rows).rows
            if _shares_key(sheet, table)
            else warehouse.read(table)
        )
        return ledger.screen_inserts(rows, existing, sheet.key)

    return ingest_uploads(
        warehouse, replace(sheet, key_required=True), validate_inserts
    ).select(*sheet.columns)


def _shares_key(sheet: Sheet, table: str) -> bool:
    return table in TABLES and TABLES[table].key == (sheet.key,)


def _read_or_create_table(warehouse: Warehouse, sheet: Sheet, table: str) -> DataFrame:
    if not warehouse.has(table):
        warehouse.replace(
            table,
            read_sheet(warehouse.read("sheet_rows"), sheet)
            .select(*sheet.columns)
            .limit(0),
        )
    return warehouse.read(table)
