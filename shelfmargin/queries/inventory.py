"""Queries on SKUs, their inventory balances and their ASINs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmargin.operators import insights, inventory, profit, renames, stock
from shelfmargin.operators.joins import flag_keys
from shelfmargin.plans import inventory as jobs
from shelfmargin.plans.uploads import import_review_notes
from shelfmargin.queries._trial import run_trial, trial_target
from shelfmargin.sources.marketplace import extract_offer_counts, extract_supply_levels
from shelfmargin.sources.responses import decode
from shelfmargin.sources.sheets import RENAMES, read_sheet
from shelfmargin.sources.warehouse import Warehouse, read_table, read_tables


def update_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKUs after registering new ones from the ledger, with their units in transit and in stock."""
    updated = run_trial(spark, folder, jobs.update_skus).read("skus")
    skus = flag_keys(updated, read_table(spark, folder, "skus"), "sku", "known")
    is_new = (~col("known")).alias("is_new")
    return skus.select(
        "sku", "asin", "wm_id", "wm_name", "az_name", is_new, "enroute", "stock"
    )


def active_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of all non-discontinued SKUs, which an inventory refresh uses in its API requests."""
    return inventory.active_skus(read_table(spark, folder, "skus")).select(
        "sku", "asin", "wm_id"
    )


def get_unrestricted_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKUs whose ASIN has never been marked as hazardous or restricted."""
    return inventory.unrestricted_asins(
        *read_tables(spark, folder, "skus", "purchases")
    )


def stock_value_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventory value at current cost and the expected profit per department."""
    skus, purchases, listings, departments = read_tables(
        spark, folder, "skus", "purchases", "listings", "departments"
    )
    return insights.stock_value_by_department(
        inventory.update_skus(skus, purchases), profit.appraise(listings, departments)
    )


def sku_sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's estimated sales, days of supply, unit profit and competition, to guide reordering."""
    skus, purchases, listings, responses = read_tables(
        spark, folder, "skus", "purchases", "listings", "responses"
    )
    supply_levels = extract_supply_levels(decode(responses, "supply"))
    offer_counts = extract_offer_counts(decode(responses, "offers"))
    return stock.sales_metrics(
        inventory.update_skus(skus, purchases), listings, supply_levels, offer_counts
    )


def stock_expiry_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expiry months of each SKU's unpacked lots, so that the oldest can be packed first."""
    return inventory.stock_expiry_by_month(read_table(spark, folder, "purchases"))


def rekey_asins(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows changed by uploaded ASIN renames. Pending review notes are imported first so they are rekeyed too."""
    with Warehouse(spark, folder, trial_target(spark)) as warehouse:
        import_review_notes(warehouse)
        warehouse.settle()
        jobs.rekey_asins(warehouse)
    return warehouse.read("asin_changes").drop("row_id")


def resolve_rename_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each SKU's ASIN through the full rename history, including chains and cycles."""
    skus, sheet_rows = read_tables(spark, folder, "skus", "sheet_rows")
    return renames.follow_rename_chains(skus, read_sheet(sheet_rows, RENAMES))
