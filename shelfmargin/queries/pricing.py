"""Queries for listing prices, profit, demand and purchase recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.functions.pricing import selling_price
from shelfmargin.operators import insights, profit, scenarios
from shelfmargin.operators.catalog import price_history
from shelfmargin.operators.quotes import OFFERS, QUOTES, apply_quotes, latest_results
from shelfmargin.plans import learning
from shelfmargin.plans import listings as jobs
from shelfmargin.plans.exports import restricted_brands
from shelfmargin.queries._trial import run_trial
from shelfmargin.sources.responses import decode
from shelfmargin.sources.retailer import extract_all_items
from shelfmargin.sources.warehouse import open_warehouse, read_tables


def transfer_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing with its source item's current price, shipping and stock status."""
    listings = run_trial(spark, folder, jobs.transfer_source_fields).read("listings")
    return listings.select("asin", "wm_id", "wm_price", "free_ship", "wm_instock")


def target_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's competitor-based target price and the resulting selling price."""
    listings = run_trial(spark, folder, jobs.set_target_prices).read("listings")
    return listings.select("asin", selling_price().alias("target_price"), "my_price")


def net_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's profit per unit after cost and fees."""
    return (
        run_trial(spark, folder, jobs.compute_net_profit)
        .read("listings")
        .select("asin", "net")
    )


def sales_rank_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's department and its sales rank as a fraction of that department's size."""
    return (
        run_trial(spark, folder, jobs.compute_sales_ranks)
        .read("listings")
        .select("asin", "dept", "salesrank")
    )


def best_buys_by_department(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return each department's top shortlisted listings by profit, using the latest offers and source prices."""
    warehouse = open_warehouse(spark, folder)
    listings, items, departments = map(
        warehouse.read, ("listings", "retail_items", "departments")
    )
    offers = latest_results(decode(warehouse.read("responses"), OFFERS.kind), [OFFERS])
    repriced = profit.target_price(
        apply_quotes(profit.transfer_source_fields(listings, items), offers)
    )
    shortlisted = profit.shortlist(
        profit.appraise(repriced, departments), restricted_brands(warehouse)
    )
    top_listings = profit.top_n_by_department(shortlisted, count)
    return top_listings.select(
        "asin", "dept", "position", "wm_price", "my_price", "net", "salesrank"
    )


def markup_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each department's shortlist and profit across markups for listings with and without a buy box."""
    warehouse = open_warehouse(spark, folder)
    return scenarios.markup_scenarios(
        warehouse.read("listings"),
        warehouse.read("departments"),
        restricted_brands(warehouse),
    )


def profitable_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's profitable intervals from its full cost and quote history.

    The intervals distinguish sustained opportunities from short-lived price anomalies.
    """
    responses, listings = read_tables(spark, folder, "responses", "listings")
    costs = price_history(extract_all_items(decode(responses, "search", "lookup")))
    quotes = {
        quote_type: quote_type.read(decode(responses, quote_type.kind))
        for quote_type in QUOTES
    }
    return scenarios.profitable_spells(
        scenarios.profit_history(listings, costs, quotes)
    )


def sourcing_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched, priced and profitable items per retailer category to help prioritise API calls."""
    return insights.build_sourcing_funnel(
        *read_tables(spark, folder, "taxonomy", "retail_items", "listings")
    )


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate unit profit quantiles per department, for setting the shortlist threshold."""
    return insights.profit_quantiles(
        profit.appraise(*read_tables(spark, folder, "listings", "departments"))
    )


def learn_fee_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the fee for each priced listing from historical quotes."""
    estimates = run_trial(spark, folder, learning.learn_fee_estimates).read(
        "predicted_fees"
    )
    return estimates.select("asin", "held_out", "predicted_fee")
