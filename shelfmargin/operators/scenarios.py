"""What-if analysis of markups and reconstruction of historical profit."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    when,
)

from shelfmargin.functions.pricing import MERCHANT_MARKUP, selling_price, unit_profit
from shelfmargin.functions.values import is_true
from shelfmargin.operators.joins import lookup
from shelfmargin.operators.ordering import with_previous, with_exclusive_running_sum
from shelfmargin.operators.profit import MIN_NET, sales_rank_fraction, shortlist
from shelfmargin.operators.quotes import QuoteType

MARKUP_PERCENTS = (0, 5, 10, 15, 20, 25, 30)
_PROFIT_INPUTS = ("wm_price", "comp_price", "lowest_fba", "lowest_merch", "fees_est")


def markup_scenarios(
    listings: DataFrame,
    departments: DataFrame,
    restricted_brands: DataFrame,
    buy_box_percents: Sequence[int] = MARKUP_PERCENTS,
    no_buy_box_percents: Sequence[int] = MARKUP_PERCENTS,
) -> DataFrame:
    """Return shortlist size, total profit and listings gained or dropped, per department and markup pair.

    Gains and drops are relative to the default markup. Only one markup in a pair applies to a listing, so each
    listing is priced once per percentage, and the aggregates for listings with and without a buy box are then paired.
    """

    def compute_net(markup: Decimal) -> Column:
        return unit_profit(coalesce(selling_price(markup, markup), "my_price"))

    percents = sorted({*buy_box_percents, *no_buy_box_percents})
    priced = sales_rank_fraction(listings, departments).withColumns(
        {
            "nets": array(*(compute_net(1 + Decimal(p) / 100) for p in percents)),
            "usual": compute_net(MERCHANT_MARKUP),
        }
    )
    # Prefilter on maximum profit: a listing that qualifies in any scenario also qualifies at its maximum.
    candidates = shortlist(
        priced.withColumn("net", greatest(array_max("nets"), "usual")),
        restricted_brands,
    )
    in_scenario = is_true(col("net") > MIN_NET)
    in_baseline = is_true(col("usual") > MIN_NET)
    net_by_percent = explode(map_from_arrays(lit(percents), "nets")).alias(
        "percent", "net"
    )
    subtotals = (
        candidates.select(
            "dept",
            "usual",
            is_true(col("comp_price") != 0).alias("has_box"),
            net_by_percent,
        )
        .groupBy("dept", "has_box", "percent")
        .agg(
            count_if(in_scenario).alias("shortlisted"),
            F.sum(when(in_scenario, col("net")))
            .cast("decimal(38,2)")
            .alias("total_net"),
            count_if(in_scenario & ~in_baseline).alias("gained"),
            count_if(in_baseline & ~in_scenario).alias("dropped"),
        )
    )
    applies = col("percent") == when(col("has_box"), col("box_markup")).otherwise(
        col("no_box_markup")
    )
    totals = (
        coalesce(F.sum(when(applies, col(name))), lit(0)).alias(name)
        for name in subtotals.columns[3:]
    )
    return (
        subtotals.unionByName(
            departments.select(col("dept_name").alias("dept")), allowMissingColumns=True
        )
        .withColumn("box_markup", explode(lit(sorted({*buy_box_percents}))))
        .withColumn("no_box_markup", explode(lit(sorted({*no_buy_box_percents}))))
        .groupBy("box_markup", "no_box_markup", "dept")
        .agg(*totals)
    )


def profit_history(
    listings: DataFrame, costs: DataFrame, quotes: Mapping[QuoteType, DataFrame]
) -> DataFrame:
    """Return each listing's ``net`` at its target price for every cost or quote fetch time.

    Each input is forward-filled from its latest fetch, even if the fetched value is null. The stored value is used
    before the first fetch.
    """
    input_cols = {
        quote.kind: [name for name in quote.columns if name in _PROFIT_INPUTS]
        for quote in quotes
    }
    cost = struct(col("price").alias("wm_price")).alias("cost")
    observations = [
        costs.join(listings.select("wm_id", "asin"), "wm_id").select(
            "asin", "fetched", cost
        ),
        *(
            results.select(
                "asin",
                "seen.fetched",
                struct("seen", *input_cols[quote.kind]).alias(quote.kind),
            )
            for quote, results in quotes.items()
        ),
    ]
    input_cols["cost"] = ["wm_price"]
    fetches = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), observations)
        .groupBy("asin", "fetched")
        .agg(*(F.max(kind).dropFields("seen").alias(kind) for kind in input_cols))
    )
    lagged = with_previous(
        fetches,
        {f"earlier_{kind}": col(kind) for kind in input_cols},
        ["fetched"],
        within=["asin"],
    )
    fill_exprs = {
        name: coalesce(kind, f"earlier_{kind}", struct(*names))[name]
        for kind, names in input_cols.items()
        for name in names
    }
    filled = lookup(
        lagged, listings.select("asin", *_PROFIT_INPUTS), "asin", "inner"
    ).withColumns(fill_exprs)
    return filled.select("asin", "fetched", unit_profit(selling_price()).alias("net"))


def profitable_spells(history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive profitable observations in a ``profit_history``.

    ``ended`` is the time of the first unprofitable observation after the run, or null if the run is ongoing.
    """
    is_profitable = is_true(col("net") > 0)
    # Gaps and islands: a run and the row that ends it share the same count of preceding unprofitable rows.
    numbered = with_exclusive_running_sum(
        history, (~is_profitable).cast("int"), ["fetched"], "spell", within=["asin"]
    )
    runs = numbered.groupBy("asin", "spell").agg(
        F.min("fetched").alias("started"),
        F.max(when(~is_profitable, col("fetched"))).alias("ended"),
        count_if(is_profitable).alias("moments"),
        F.min(when(is_profitable, col("net"))).alias("min_net"),
        F.max("net").alias("max_net"),
    )
    return runs.filter(col("moments") > 0).drop("spell")
