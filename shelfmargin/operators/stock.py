"""Reconcile marketplace inventory reports with internal records and estimate sales velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    try_divide,
    try_subtract,
    when,
)

from shelfmargin.functions.ledger import total_units
from shelfmargin.functions.pricing import selling_price, unit_profit
from shelfmargin.operators.inventory import with_listing
from shelfmargin.operators.merge import latest_per_key
from shelfmargin.operators.ordering import with_previous
from shelfmargin.schemas import MONEY

DAYS_PER_MONTH = 30


def audit_stock(
    report_lines: DataFrame, skus: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare each SKU's latest report line with its stored ASIN, available units and target price.

    Each gap is the reported value minus the expected value, or null if either is missing. ``finding`` names the
    most severe discrepancy, if any.
    """
    reported = latest_per_key(
        report_lines.filter(isnotnull("sku")), "sku", "seen"
    ).selectExpr(
        "sku",
        "seen.fetched AS reported_at",
        *(f"{name} AS reported_{name}" for name in ("asin", "price", "quantity")),
    )
    stored_skus = skus.select("sku", "asin", "available", lit(True).alias("known"))
    expected = with_listing(
        stored_skus, listings.withColumn("target", selling_price()), "target"
    )
    gaps = {
        "quantity_gap": try_subtract("reported_quantity", "available"),
        "price_gap": (col("reported_price") - col("target")).try_cast(MONEY),
    }
    finding = (
        when(isnull("known"), "unknown_sku")
        .when(isnull("reported_at"), "not_reported")
        .when(col("reported_asin") != col("asin"), "asin_differs")
        .when(gaps["quantity_gap"] != 0, "quantity_differs")
        .when(gaps["price_gap"] != 0, "price_differs")
    )
    compared = reported.join(expected, "sku", "full").withColumns(gaps)
    return compared.select(*reported.columns, *gaps, finding.alias("finding"))


def sales_metrics(
    sku_balances: DataFrame,
    listings: DataFrame,
    supply_levels: DataFrame,
    offers: DataFrame,
) -> DataFrame:
    """Return estimated sales, days of supply across all units held, unit profit and competition per SKU.

    The marketplace does not report sales, so they are estimated from decreases in ``supply_levels``. This needs at
    least two observations and misses sales offset by a shipment arriving between the same two observations.
    """
    observations = latest_per_key(supply_levels, ["sku", "fetched"], "seen").drop(
        "seen"
    )
    lagged = with_previous(
        observations, {"previous": col("units")}, ["fetched"], within=["sku"]
    )
    decrease = col("previous") - least("previous", "units")
    elapsed_seconds = (
        (F.max("fetched") - F.min("fetched")).cast("decimal(20,6)").cast("double")
    )
    sales = lagged.groupBy("sku").agg(
        F.sum(decrease).alias("units_sold"),
        (elapsed_seconds / timedelta(days=1).total_seconds()).alias("days"),
        max_by("units", "fetched").alias("last_units"),
    )
    skus = with_listing(
        sku_balances, listings.withColumn("unit_profit", unit_profit()), "unit_profit"
    )
    inventory_units = total_units("last_units", "enroute", "stock").cast("double")
    return (
        with_listing(skus, latest_per_key(offers, "asin", "seen"), "competition")
        .join(sales, "sku", "left")
        .withColumn(
            "monthly_sales",
            try_divide(DAYS_PER_MONTH * col("units_sold").cast("double"), "days"),
        )
        .withColumn(
            "days_left", try_divide(DAYS_PER_MONTH * inventory_units, "monthly_sales")
        )
        .select(
            "sku",
            "units_sold",
            "monthly_sales",
            "days_left",
            "unit_profit",
            "competition",
        )
    )
