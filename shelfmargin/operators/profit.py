"""Build the buying shortlist from competitor prices: cost, selling price, profit and demand."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lower,
    row_number,
    struct,
    trim,
    when,
)

from shelfmargin.functions.pricing import MERCHANT_MARKUP, selling_price, unit_profit
from shelfmargin.functions.products import MAX_RANKS
from shelfmargin.functions.values import flag
from shelfmargin.operators.joins import (
    lookup,
    select_by_keys,
    small_table_lookup,
    exclude_keys,
)
from shelfmargin.operators.merge import recompute
from shelfmargin.operators.ordering import with_row_number

MIN_NET = Decimal(0)
# A listing's sales rank must be within this top fraction of its department.
MAX_SALESRANK = 0.1

_SHORTLIST_COLUMNS = (
    "az_name",
    "az_brand",
    "wm_id",
    "wm_price",
    "my_price",
    "fees_est",
    "net",
    "dept",
    "salesrank",
)


def source_fields() -> dict[str, Column]:
    """Map listing column names to the item expressions that populate them."""
    return {
        "wm_price": col("price"),
        "free_ship": flag(col("free_ship")),
        "wm_instock": flag(col("in_stock"), "available", "not available"),
    }


def transfer_source_fields(
    listings: DataFrame, items: DataFrame, item_ids: DataFrame | None = None
) -> DataFrame:
    """Copy the price, stock and shipping status of each item, or only those in ``item_ids``, to its listings.

    Recomputes ``net`` for the matched listings using the new cost.
    """
    field_exprs = source_fields()
    source = struct(*(value.alias(name) for name, value in field_exprs.items())).alias(
        "source"
    )
    joined = lookup(
        listings,
        select_by_keys(items.select("wm_id", source), item_ids, "wm_id"),
        "wm_id",
    )
    is_unmatched = col("source").isNull()
    updates = {
        name: when(is_unmatched, col(name)).otherwise(col(f"source.{name}"))
        for name in field_exprs
    }
    net = when(is_unmatched, col("net")).otherwise(unit_profit())
    return joined.withColumns(updates).withColumn("net", net).select(*listings.columns)


def target_price(
    listings: DataFrame,
    asins: DataFrame | None = None,
    buy_box_markup: Decimal = MERCHANT_MARKUP,
    no_buy_box_markup: Decimal = MERCHANT_MARKUP,
) -> DataFrame:
    """Set ``my_price`` from competitor prices. Listings with no competitor price are unchanged."""
    price = coalesce(selling_price(buy_box_markup, no_buy_box_markup), "my_price")
    return recompute(listings, {"my_price": price}, asins, "asin")


def net_profit(listings: DataFrame, asins: DataFrame | None = None) -> DataFrame:
    """Set ``net``, the profit per unit after cost and fees."""
    return recompute(listings, {"net": unit_profit()}, asins, "asin")


def sales_rank_fraction(
    listings: DataFrame, departments: DataFrame, asins: DataFrame | None = None
) -> DataFrame:
    """Set ``dept`` and ``salesrank`` from the first rank that matches a department, checking up to ``MAX_RANKS``.

    ``salesrank`` is the rank as a fraction of the department's size, which makes demand comparable across
    departments.
    """
    return recompute(
        _with_demand(listings, departments), _demand_columns(), asins, "asin"
    ).drop("_demand")


def appraise(
    listings: DataFrame, departments: DataFrame, asins: DataFrame | None = None
) -> DataFrame:
    """Compute ``sales_rank_fraction`` and ``net_profit`` in one step."""
    updates = {**_demand_columns(), "net": unit_profit()}
    return recompute(_with_demand(listings, departments), updates, asins, "asin").drop(
        "_demand"
    )


def find_stale_appraisals(listings: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the ``asin`` of each listing that ``appraise`` would update, e.g. after a department's size changes."""
    derived = struct("net", *_demand_columns())
    recomputed = appraise(listings.withColumn("_stored", derived), departments)
    return recomputed.filter(derived != col("_stored")).select("asin")


def shortlist(
    listings: DataFrame,
    restricted_brands: DataFrame,
    min_net: Decimal = MIN_NET,
    max_salesrank: float = MAX_SALESRANK,
) -> DataFrame:
    """Return in-stock listings with free shipping that meet the profit and sales rank thresholds.

    Excludes brands in the ``brand`` column of ``restricted_brands``, ignoring case and leading or trailing spaces.
    """
    is_sellable = col("wm_instock") & col("free_ship")
    candidates = listings.filter(
        is_sellable & (col("net") > min_net) & (col("salesrank") <= max_salesrank)
    )
    return exclude_keys(
        candidates.withColumn("_brand", lower(trim("az_brand"))),
        restricted_brands.select(lower(trim("brand")).alias("_brand")),
        "_brand",
    ).drop("_brand")


def rank_by_profit(shortlisted: DataFrame) -> DataFrame:
    """Select the shortlist's display columns and number its rows by descending profit."""
    ranked = with_row_number(
        shortlisted.select("asin", *_SHORTLIST_COLUMNS), [desc("net"), "asin"]
    )
    return ranked.select("asin", "position", *_SHORTLIST_COLUMNS)


def top_n_by_department(shortlisted: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most profitable listings per department. Spark applies the group limit before the shuffle."""
    position = row_number().over(
        Window.partitionBy("dept").orderBy(desc("net"), "asin")
    )
    return shortlisted.withColumn("position", position).filter(col("position") <= n)


def _with_demand(listings: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the ``_demand`` struct. Ranks are looked up by array index to avoid an explode and re-aggregation."""
    dept_sizes = departments.selectExpr(
        "category_id AS _category", "struct(dept_name, num_products) AS _department"
    )
    with_department = small_table_lookup(dept_sizes, "_category")
    ranked = listings.selectExpr(
        "*", "null AS _demand", "get(ranks, 0).category_id AS _category"
    )
    for index in range(MAX_RANKS):
        ratio = f"try_divide(get(ranks, {index}).rank, _department.num_products)"
        demand = f"if(isnull(_department.dept_name), null, struct(_department.dept_name AS dept, {ratio} AS salesrank))"
        ranked = with_department(ranked).selectExpr(
            "* EXCEPT (_demand, _category, _department)",
            f"coalesce(_demand, {demand}) AS _demand",
            f"get(ranks, {index + 1}).category_id AS _category",
        )
    return ranked.drop("_category")


def _demand_columns() -> dict[str, Column]:
    return {name: col(f"_demand.{name}") for name in ("dept", "salesrank")}
