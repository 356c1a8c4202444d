"""Queries for applying uploaded worksheets and auto-filling draft rows."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmargin.operators import drafts
from shelfmargin.operators.joins import flag_keys, lookup
from shelfmargin.operators.merge import latest_per_key
from shelfmargin.plans import uploads as jobs
from shelfmargin.plans.intake import APPLIED
from shelfmargin.queries._trial import AS_OF, run_trial
from shelfmargin.sources import sheets
from shelfmargin.sources.sheets import read_sheet
from shelfmargin.sources.warehouse import Warehouse, read_table, read_tables


def import_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Import the purchase sheets and return each row with its upload's insert status or rejection reason."""
    warehouse = run_trial(spark, folder, jobs.import_purchases)
    outcomes = warehouse.read("sheet_outcomes").replace(APPLIED, "inserted", "outcome")
    purchase_rows = read_sheet(warehouse.read("sheet_rows"), sheets.PURCHASED).join(
        outcomes, "row_id"
    )
    return purchase_rows.select(
        "row_id", "upload_id", "outcome", *sheets.PURCHASED.columns
    )


def apply_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after applying the receiving sheets."""
    return _apply_ledger_job(spark, folder, jobs.apply_receipts).select(
        *sheets.RECEIPTS.columns, "edited"
    )


def apply_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after applying the packing sheets, with the routing flag of each purchase's SKU."""
    warehouse = run_trial(spark, folder, jobs.apply_packing)
    joined = lookup(
        warehouse.read("purchases"),
        warehouse.read("skus").select("sku", "non_joliet"),
        "sku",
    )
    return joined.select(
        "purchase_id", "labeled", "packed", "lost", "pack_date", "notes", "non_joliet"
    )


def apply_flag_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's handling flags after applying the flag sheets."""
    return (
        run_trial(spark, folder, jobs.apply_flag_edits)
        .read("skus")
        .select(*sheets.FLAGS.columns)
    )


def import_expiry_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's expiry lots after importing the manually entered lots."""
    return _apply_ledger_job(spark, folder, jobs.import_expiry_lots).select(
        "purchase_id", "expire", "edited"
    )


def ledger_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all ledger sheets in entry order and return each purchase with its SKU's flags and balances."""
    warehouse = run_trial(spark, folder, jobs.ledger_cycle)
    purchases = warehouse.read("purchases").select(
        *(
            "purchase_id",
            "sku",
            "bought",
            "received",
            "cancelled",
            "labeled",
            "packed",
            "lost",
        ),
        *("pack_date", "notes", "expire"),
    )
    balance_columns = (col(name).alias(f"sku_{name}") for name in ("enroute", "stock"))
    skus = warehouse.read("skus").select(
        "sku", "discontinue", "non_joliet", *balance_columns
    )
    return lookup(purchases, skus, "sku").select(
        *purchases.columns, *skus.drop("sku").columns
    )


def import_review_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest review note for each ASIN, with its source row ID."""
    return run_trial(spark, folder, jobs.import_review_notes).read("review_notes")


def import_restricted_brands(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the brands restricted from sale and the date each was checked."""
    return run_trial(spark, folder, jobs.import_restricted_brands, as_of).read(
        "restricted_brands"
    )


def import_department_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's size after applying the uploaded totals, flagging new department names."""
    sizes = run_trial(spark, folder, jobs.import_department_totals).read(
        "department_sizes"
    )
    flagged = flag_keys(
        sizes, read_table(spark, folder, "departments"), "dept_name", "known"
    )
    return flagged.select("dept_name", "num_products", (~col("known")).alias("is_new"))


def import_taxonomy_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taxonomy after applying the uploaded crawl inclusion flags."""
    taxonomy = run_trial(spark, folder, jobs.import_taxonomy_edits).read("taxonomy")
    return taxonomy.select("full_id", "include", "subcat_name", "active")


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in partial draft rows from listings and SKUs, looked up by ASIN, item ID or SKU."""
    sheet_rows, listings, skus = read_tables(
        spark, folder, "sheet_rows", "listings", "skus"
    )
    return drafts.complete_rows(read_sheet(sheet_rows, sheets.DRAFTS), listings, skus)


def complete_rows_manual(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in draft rows from past purchases, listings and review notes."""
    sheet_rows, purchases, listings = read_tables(
        spark, folder, "sheet_rows", "purchases", "listings"
    )
    valid_notes = sheets.screen_uploads(
        read_sheet(sheet_rows, sheets.REVIEW_NOTES)
    ).filter(col("reason").isNull())
    draft_rows = read_sheet(sheet_rows, sheets.DRAFTS)
    return drafts.complete_rows_manual(
        draft_rows, purchases, latest_per_key(valid_notes, "asin", "row_id"), listings
    )


def reuse_shortest_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the SKU entered in each purchase row with the shortest existing SKU for its ASIN."""
    sheet_rows, skus = read_tables(spark, folder, "sheet_rows", "skus")
    return drafts.reuse_shortest_sku(read_sheet(sheet_rows, sheets.PURCHASED), skus)


def _apply_ledger_job(
    spark: SparkSession, folder: str, job: Callable[[Warehouse], None]
) -> DataFrame:
    """Run the job and return the purchases, with an ``edited`` flag marking those updated by this run."""
    before = read_table(spark, folder, "purchases").select(
        "purchase_id", col("edited_by_row").alias("earlier_row")
    )
    after = run_trial(spark, folder, job).read("purchases").join(before, "purchase_id")
    return after.withColumn(
        "edited", ~col("edited_by_row").eqNullSafe(col("earlier_row"))
    )
