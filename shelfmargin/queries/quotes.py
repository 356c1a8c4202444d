"""Queries for marketplace price, fee, supply and report responses, and the resulting table updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.operators import quotes
from shelfmargin.plans.inventory import refresh_supply
from shelfmargin.plans.listings import refresh_quotes
from shelfmargin.queries._trial import run_trial
from shelfmargin.sources import marketplace
from shelfmargin.sources.reports import parse_deduplicated_reports
from shelfmargin.sources.responses import decode, deduplicate_responses
from shelfmargin.sources.warehouse import read_table


def competitive_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of buy-box prices, trade-in values and sales ranks. Listings keep only the latest values."""
    return _get_quote_history(spark, folder, "buy_box", marketplace.competitive_prices)


def offer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ingested competing offer with its fulfilment channel and landed price."""
    return _get_quote_history(spark, folder, "offers", marketplace.offer_rows)


def lowest_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the lowest offer in each fulfilment channel."""
    return _get_quote_history(spark, folder, "offers", marketplace.lowest_offers)


def get_fee_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of fee quotes and the prices they were requested for."""
    return _get_quote_history(spark, folder, "fees", marketplace.fee_estimates)


def inventory_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's inventory history at the marketplace's warehouse."""
    return _get_quote_history(spark, folder, "supply", marketplace.inventory_supply)


def buy_box_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest responses and return each listing's buy-box price, trade-in value, ranks and refresh time."""
    return _refresh_quotes(spark, folder, quotes.BUY_BOX)


def lowest_offer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest responses and return each listing's lowest offer per channel and refresh time."""
    return _refresh_quotes(spark, folder, quotes.OFFERS)


def refresh_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest responses and return each listing's quoted price, fee and refresh time."""
    return _refresh_quotes(spark, folder, quotes.FEES)


def supply_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest supply responses and return each SKU's FNSKU and inventory quantities."""
    return (
        run_trial(spark, folder, refresh_supply)
        .read("skus")
        .select("sku", "fnsku", "processing", "available")
    )


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested report's readiness and the ID needed to fetch it."""
    return quotes.reconcile_reports(
        decode(read_table(spark, folder, "responses"), "report_requests", "report_list")
    )


def load_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all tab-separated reports into a single typed DataFrame."""
    return parse_deduplicated_reports(read_table(spark, folder, "responses"))


def _get_quote_history(
    spark: SparkSession,
    folder: str,
    kind: str,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    history = extract(
        deduplicate_responses(decode(read_table(spark, folder, "responses"), kind))
    )
    return history.select(
        "seen.response_id", "seen.position", "seen.fetched", "*"
    ).drop("seen")


def _refresh_quotes(
    spark: SparkSession, folder: str, quote_type: quotes.QuoteType
) -> DataFrame:
    warehouse = run_trial(spark, folder, refresh_quotes, [quote_type])
    listings_with_timestamps = warehouse.read("listings").join(
        warehouse.read("listing_stamps"), "asin", "left"
    )
    return listings_with_timestamps.select(
        "asin", *quote_type.columns, quote_type.stage
    )
