"""Queries on refresh timestamps and the records that are due for a refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmargin.operators import crawls, profit, stamps, worklists
from shelfmargin.operators.inventory import active_skus
from shelfmargin.operators.usage import calls_used, search_usage
from shelfmargin.plans import listings as jobs
from shelfmargin.plans.exports import restricted_brands
from shelfmargin.queries._trial import AS_OF, SINCE, run_trial
from shelfmargin.sources.sheets import PICKED_ITEMS, read_sheet_keys
from shelfmargin.sources.warehouse import open_warehouse, read_table, read_tables


def record_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing timestamps after merging in the refresh event log."""
    return run_trial(spark, folder, jobs.record_stamp_events).read("listing_stamps")


def get_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing timestamps after recording when each listing's retailer item was last fetched."""
    return run_trial(spark, folder, jobs.stamp_source_freshness).read("listing_stamps")


def approx_refresh_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare event counts with approximate distinct listings per day and stage, to show quota spent on repeats."""
    return stamps.refresh_coverage(read_table(spark, folder, "stamp_events"))


def get_due_categories(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the categories due for a crawl, least recently searched first."""
    return crawls.categories_due(read_table(spark, folder, "taxonomy"), as_of)


def plan_crawl_pages(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the search pages of the due categories, flagging those within the daily API call budget."""
    taxonomy, calls = read_tables(spark, folder, "taxonomy", "api_calls")
    return crawls.crawl_page_plan(
        taxonomy, as_of, calls_used(search_usage(calls), as_of)
    )


def items_due_for_match(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the catalogue items due for marketplace matching."""
    return worklists.items_due_for_match(
        read_table(spark, folder, "retail_items"), as_of
    )


def pricing_due(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the sellable listings with stale buy-box or lowest-offer prices."""
    return worklists.pricing_due(
        *read_tables(spark, folder, "listings", "listing_stamps", "retail_items"), as_of
    )


def fees_due(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings repriced since their last fee quote, with the price to request fees for."""
    return worklists.fees_due(*read_tables(spark, folder, "listings", "listing_stamps"))


def shortlist_recheck_due(
    spark: SparkSession, folder: str, since: datetime = SINCE
) -> DataFrame:
    """Return the pending quote requests of a shortlist recheck, so that an interrupted recheck can resume."""
    warehouse = open_warehouse(spark, folder)
    listings, departments, timestamps = map(
        warehouse.read, ("listings", "departments", "listing_stamps")
    )
    shortlisted = profit.shortlist(
        profit.appraise(listings, departments), restricted_brands(warehouse)
    )
    return worklists.shortlist_recheck_due(shortlisted, timestamps, since)


def get_due_added_items(
    spark: SparkSession, folder: str, since: datetime = SINCE
) -> DataFrame:
    """Return the pending quote requests for the manually selected items."""
    listings, timestamps, sheet_rows = read_tables(
        spark, folder, "listings", "listing_stamps", "sheet_rows"
    )
    return worklists.added_items_due(
        listings, timestamps, read_sheet_keys(sheet_rows, PICKED_ITEMS), since
    )


def get_skus_due_for_fees(
    spark: SparkSession, folder: str, since: datetime = SINCE
) -> DataFrame:
    """Return the SKUs repriced by an inventory refresh that still need a fee quote."""
    return worklists.inventory_fees_due(
        *read_tables(spark, folder, "skus", "listing_stamps"), since
    )


def merge_worklists(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the queue of owned ASINs awaiting a buy-box quote with the other listings due for one."""
    queue = active_skus(read_table(spark, folder, "skus")).select("asin").dropna()
    due_asins = (
        pricing_due(spark, folder, as_of)
        .filter(col("stage") == "az_comp_price")
        .select("asin")
    )
    return worklists.merge_worklists(queue, due_asins, "asin")


def request_batches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group all pending work into request batches within each service's batch size limit."""
    tables = read_tables(
        spark, folder, "retail_items", "listings", "listing_stamps", "skus"
    )
    return worklists.request_batches(worklists.open_work(*tables, as_of))
