"""Business summaries: the sourcing funnel, profit percentiles and inventory valuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, percentile_approx

from shelfmargin.functions.ledger import total_units
from shelfmargin.functions.pricing import unit_profit
from shelfmargin.operators.inventory import BALANCES, with_listing

NO_DEPARTMENT = "(none)"
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_sourcing_funnel(
    taxonomy: DataFrame, items: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count the stored, matched, priced and profitable items in each retailer category."""
    item_profits = listings.groupBy("wm_id").agg(
        lit(True).alias("matched"), F.max(unit_profit()).alias("best_net")
    )
    counts = {
        "num_stored": F.count("*"),
        "num_matched": F.count("matched"),
        "num_priced": F.count("best_net"),
        "num_profitable": count_if(col("best_net") > 0),
    }
    funnel = (
        items.join(item_profits, "wm_id", "left")
        .groupBy(col("path").alias("full_id"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("best_net").alias("best_net"),
        )
    )
    return (
        taxonomy.select("full_id")
        .join(funnel, "full_id", "left")
        .fillna(0, list(counts))
    )


def profit_quantiles(
    appraised_listings: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate percentiles of unit profit per department, using a bounded-size sketch."""
    quantiles = percentile_approx(
        "net", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        appraised_listings.dropna(subset=["dept", "net"])
        .groupBy("dept")
        .agg(
            F.count("*").alias("num_listings"),
            *(
                quantiles[i].alias(f"net_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def stock_value_by_department(
    sku_balances: DataFrame, appraised_listings: DataFrame
) -> DataFrame:
    """Sum units across all balances, their current cost and their expected profit, per department."""
    inventory = sku_balances.select(
        "asin", total_units(*BALANCES).alias("units")
    ).filter(col("units") > 0)
    return (
        with_listing(inventory, appraised_listings, "dept", "wm_price", "net")
        .groupBy(coalesce("dept", lit(NO_DEPARTMENT)).alias("dept"))
        .agg(
            F.count("*").alias("num_skus"),
            F.sum("units").alias("units"),
            _total_value("wm_price").alias("cost_value"),
            _total_value("net").alias("expected_profit"),
            count_if(col("net").isNull()).alias("unpriced_skus"),
        )
    )


def _total_value(amount_col: str) -> Column:
    return coalesce(F.sum(col("units") * col(amount_col)), lit(0)).cast("decimal(38,2)")
