"""Queries on retailer data: raw responses, the catalogue, the taxonomy and crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from shelfmargin.operators import catalog, crawls
from shelfmargin.plans import catalog as jobs
from shelfmargin.plans import intake
from shelfmargin.queries._trial import run_trial
from shelfmargin.sources import responses, retailer
from shelfmargin.sources.bodies import RETAILER_KINDS
from shelfmargin.sources.responses import decode, deduplicate_responses, verdicts
from shelfmargin.sources.sheets import PICKED_ITEMS, read_sheet_keys
from shelfmargin.sources.warehouse import read_table, read_tables

_ITEM_COLUMNS = ("wm_id", "fetched", *retailer.ITEM_ATTRIBUTES, "path", "last_matched")


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each retailer response with its error code, if any, and the total result count for searches."""
    raw_responses = read_table(spark, folder, "responses").filter(
        col("kind").isin(*RETAILER_KINDS)
    )
    classified = responses.classify_responses(raw_responses)
    return classified.select(
        "response_id", "kind", "error_code", "total_results"
    ).distinct()


def archive_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every raw response once, and summarise the archive by kind and outcome."""
    archive = run_trial(spark, folder, intake.archive_responses).read(
        "response_archive"
    )
    # Empty partition values are read back as null; neither column is otherwise null.
    groups = archive.fillna("", ["kind", "outcome"]).groupBy("kind", "outcome")
    return groups.agg(
        F.count("*").alias("num_responses"),
        coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
        F.min("fetched").alias("first_fetched"),
        F.max("fetched").alias("last_fetched"),
    )


def search_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items from successful search pages, each with its cleaned UPC or reject reason."""
    pages = deduplicate_responses(
        decode(read_table(spark, folder, "responses"), "search")
    )
    return catalog.clean_upcs(retailer.extract_search_items(pages)).select(
        "response_id",
        "position",
        "fetched",
        "wm_id",
        "name",
        "price",
        "upc",
        "reject_reason",
    )


def lookup_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items from successful lookup responses, each with its raw UPC."""
    lookups = deduplicate_responses(
        decode(read_table(spark, folder, "responses"), "lookup")
    )
    return retailer.extract_lookup_items(lookups).drop("seen", "path")


def key_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Find item ids that were requested in a lookup but not returned, or returned but not requested."""
    return catalog.key_discrepancies(
        decode(read_table(spark, folder, "responses"), "lookup")
    )


def source_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct retailer price changes from the raw responses, since the catalogue keeps no price history."""
    decoded = decode(read_table(spark, folder, "responses"), "search", "lookup")
    return catalog.price_changes(retailer.extract_all_items(decoded))


def catalog_crawl_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue after loading all search pages and flagging duplicate UPCs."""
    return (
        run_trial(spark, folder, jobs.load_search_pages)
        .read("retail_items")
        .select(*_ITEM_COLUMNS, "dup")
    )


def lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue after loading all items fetched by id."""
    return (
        run_trial(spark, folder, jobs.load_lookups)
        .read("retail_items")
        .select(*_ITEM_COLUMNS)
    )


def purge_bad_upcs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that remain after dropping those with a non-numeric UPC."""
    return (
        run_trial(spark, folder, jobs.purge_bad_upcs)
        .read("retail_items")
        .select("wm_id", "upc", "name", "price")
    )


def flag_duplicate_upcs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every item with a flag for whether another item has the same UPC."""
    return (
        run_trial(spark, folder, jobs.flag_duplicate_upcs)
        .read("retail_items")
        .select("wm_id", "upc", "dup")
    )


def stalest_items(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the ``count`` catalogue items with the oldest data."""
    return catalog.stalest_items(read_table(spark, folder, "retail_items"), count)


def select_items_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogue rows for the manually selected item ids, flagging unknown ids."""
    items, sheet_rows = read_tables(spark, folder, "retail_items", "sheet_rows")
    return catalog.select_items(items, read_sheet_keys(sheet_rows, PICKED_ITEMS))


def taxonomy_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leaf categories of each valid taxonomy snapshot, with their ancestors."""
    return retailer.taxonomy_leaves(
        deduplicate_responses(
            decode(read_table(spark, folder, "responses"), "taxonomy")
        )
    ).drop("seen")


def taxonomy_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taxonomy after applying all snapshots, with each leaf's first-seen name."""
    warehouse = run_trial(spark, folder, jobs.sync_taxonomy)
    static_taxonomy = warehouse.read("taxonomy_static")
    current = warehouse.read("taxonomy").select(
        *static_taxonomy.columns, "birthdate", "include"
    )
    return current.join(
        static_taxonomy.select("full_id", col("subcat_name").alias("first_name")),
        "full_id",
    )


def mirror_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Return every category with its first-seen names and current active flag."""
    return run_trial(spark, folder, jobs.sync_taxonomy).read("taxonomy_static")


def crawl_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attempts, billable calls, status and item count of each category or keyword crawl."""
    return _landed_crawls(spark, folder).drop("announced")


def keyword_page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each keyword search's result pages and their fetch status, so that an interrupted search can resume."""
    return crawls.keyword_page_plan(_landed_crawls(spark, folder))


def record_crawl_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's crawl status after recording all crawls in the raw responses."""
    taxonomy = run_trial(spark, folder, jobs.record_crawls).read("taxonomy")
    return taxonomy.select("full_id", "success", "last_searched", "num_items")


def _landed_crawls(spark: SparkSession, folder: str) -> DataFrame:
    searches = verdicts(read_table(spark, folder, "responses"), "search")
    return crawls.crawl_outcomes(crawls.crawl_attempts(searches).distinct())
