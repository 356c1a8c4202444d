"""Queries that export sheets and copy tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from shelfmargin.operators.ledger import expiry_lot_labels
from shelfmargin.plans import exports as jobs
from shelfmargin.queries._trial import run_trial, trial_target
from shelfmargin.sources.scratch import checkpoint
from shelfmargin.sources.sheets import EXPIRY, read_sheet
from shelfmargin.sources.warehouse import Warehouse, read_tables

# Header of the sheet used to select categories for crawling.
TAXONOMY_SHEET = (
    "full_id",
    "include",
    "dept_name",
    "cat_name",
    "subcat_name",
    "reviewer",
    "active",
    "success",
    "last_searched",
    "num_items",
)
LEDGER_COPY = ("sku", "purchase_id", "carrier", "notes", "bought", "received", "expire")


def export_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the shortlisted listings, ordered by descending profit."""
    with Warehouse(spark, folder, trial_target(spark)) as warehouse:
        return jobs.export_shortlist(warehouse)


def export_owned_products(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return every active SKU with its flags, balances, price, profit and sales rank."""
    return _publish_sheet(spark, folder, jobs.export_owned_products, "owned_products")


def export_enroute_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the purchases that still have units in transit."""
    return _publish_sheet(
        spark, folder, jobs.export_enroute_purchases, "enroute_purchases"
    )


def export_in_stock_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the purchases that have units waiting to be packed, with their handling flags."""
    return _publish_sheet(
        spark, folder, jobs.export_in_stock_purchases, "in_stock_purchases"
    )


def export_retired_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the discontinued SKUs with no remaining inventory."""
    return _publish_sheet(spark, folder, jobs.export_retired_skus, "retired_skus")


def audit_stock_reports(
    spark: SparkSession, folder: str, report_files: str | None = None
) -> DataFrame:
    """Export and return a per-SKU reconciliation of the latest stock report against internal records."""
    return _publish_sheet(
        spark,
        folder,
        partial(jobs.audit_stock_reports, report_files=report_files),
        "stock_audit",
    )


def export_taxonomy_sheet(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = TAXONOMY_SHEET,
    where: Column | str | None = None,
) -> DataFrame:
    """Export the taxonomy for editing with ``columns`` as the header, and read the CSV back."""
    return run_trial(spark, folder, jobs.export_sheet, "taxonomy", columns, where).read(
        "taxonomy_sheet"
    )


def export_expiry_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return display labels for the stored lots of the purchases on the expiry sheet, in sheet order."""
    sheet_rows, purchases = read_tables(spark, folder, "sheet_rows", "purchases")
    return expiry_lot_labels(read_sheet(sheet_rows, EXPIRY), purchases)


def copy_table(
    spark: SparkSession,
    folder: str,
    table: str = "purchases",
    columns: Sequence[str] = LEDGER_COPY,
) -> DataFrame:
    """Copy a table's selected columns in the given order, validating its key, and read the copy back."""
    return run_trial(
        spark, folder, jobs.copy_table, table, f"{table}_copy", columns
    ).read(f"{table}_copy")


def _publish_sheet(
    spark: SparkSession,
    folder: str,
    job: Callable[[Warehouse], DataFrame],
    sheet_name: str,
) -> DataFrame:
    """Compute the result once, then export and return it. Reading the CSV back would turn empty strings into nulls."""
    with Warehouse(spark, folder, trial_target(spark)) as warehouse:
        return warehouse.export(sheet_name, checkpoint(job(warehouse)))
