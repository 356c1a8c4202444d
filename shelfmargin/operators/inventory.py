"""The reseller's inventory: SKUs and their balances, derived from the purchase ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
    zeroifnull,
)

from shelfmargin.functions.ledger import units_enroute, units_in_stock
from shelfmargin.functions.values import is_true
from shelfmargin.operators.joins import lookup, exclude_keys
from shelfmargin.operators.merge import apply_updates, incoming, upsert
from shelfmargin.schemas import HANDLING_FLAGS

# Keywords in a purchase's notes that block its ASIN from being sent to the marketplace's warehouse.
RESTRICTION_WORDS = ("hazmat", "restricted")

LEDGER_BALANCES = ("enroute", "stock")
BALANCES = (*LEDGER_BALANCES, "processing", "available")


def register_skus(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """Insert new SKUs, using the attributes of each SKU's first purchase.

    Purchases marked ``omit_from_skus`` are ignored.
    """
    attributes = struct(
        col("purchase_id").alias("registered_by_purchase"),
        "asin",
        "wm_id",
        "wm_name",
        "az_name",
    )
    first_purchases = (
        purchases.filter(col("sku").isNotNull() & ~is_true(col("omit_from_skus")))
        .groupBy("sku")
        .agg(min_by(attributes, "purchase_id").alias("first"))
    )
    new_skus = first_purchases.join(skus, "sku", "left_anti").select("sku", "first.*")
    return skus.unionByName(new_skus, allowMissingColumns=True)


def register_entered_skus(skus: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Insert new SKUs from a purchase sheet, setting ``created_by`` to the first row that references each."""
    attributes = struct(
        col("row_id").alias("created_by"),
        col("purchase_id").alias("registered_by_purchase"),
        "asin",
        "wm_id",
    )
    first_rows = (
        sheet_rows.filter(isnotnull("sku"))
        .groupBy("sku")
        .agg(F.min(attributes).alias("first"))
    )
    return skus.unionByName(
        first_rows.join(skus, "sku", "left_anti").select("sku", "first.*"),
        allowMissingColumns=True,
    )


def inventory_balances(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """Set the ``enroute`` and ``stock`` balances of each SKU that has purchases."""
    return apply_totals(skus, unit_totals(purchases))


def unit_totals(purchases: DataFrame) -> DataFrame:
    """Sum the ``enroute`` and ``stock`` units of each SKU's purchases. Totals may be negative."""
    return _sum_units(_signed_units(purchases, 1))


def compute_unit_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the change in ``unit_totals`` per SKU caused by updating or inserting these purchases."""
    return _sum_units(_signed_units(before, -1).union(_signed_units(after, 1)))


def add_units(totals: DataFrame, differences: DataFrame) -> DataFrame:
    sums = {name: zeroifnull(name) + incoming(name) for name in LEDGER_BALANCES}
    return upsert(totals, differences, "sku", computed=sums)


def apply_totals(skus: DataFrame, totals: DataFrame) -> DataFrame:
    """Set SKU balances. Only the total is clamped at 0, because one purchase may offset another's shortfall."""
    balances = {name: greatest(incoming(name), lit(0)) for name in LEDGER_BALANCES}
    return apply_updates(skus, totals, "sku", computed=balances)


def update_skus(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    return inventory_balances(register_skus(skus, purchases), purchases)


def is_active() -> Column:
    return ~is_true(col("discontinue"))


def active_skus(skus: DataFrame) -> DataFrame:
    return skus.filter(is_active())


def retired_skus(sku_balances: DataFrame) -> DataFrame:
    """Return discontinued SKUs whose four balances are all non-null and sum to zero."""
    sold_out = sum(map(col, BALANCES)) == 0
    return sku_balances.filter(col("discontinue") & sold_out).select(
        "sku", "asin", *BALANCES
    )


def with_listing(skus: DataFrame, listings: DataFrame, *columns: str) -> DataFrame:
    """Left join the given listing columns to each SKU. They are null if the SKU has no listing."""
    return lookup(skus, listings.select("asin", *columns), "asin").select(
        *skus.columns, *columns
    )


def owned_products(sku_balances: DataFrame, appraised_listings: DataFrame) -> DataFrame:
    """Return active SKUs with their flags and balances, and their listing's prices, profit and sales rank."""
    owned = active_skus(sku_balances).select(
        "sku", "asin", "wm_id", *HANDLING_FLAGS, *BALANCES
    )
    return with_listing(
        owned, appraised_listings, "wm_price", "my_price", "net", "salesrank"
    )


def enroute_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases with units still in transit."""
    return purchases.select(
        "purchase_id",
        "sku",
        "asin",
        "wm_name",
        "bought",
        "received",
        "cancelled",
        "lost",
        "notes",
        units_enroute().alias("enroute"),
    ).filter(col("enroute") > 0)


def in_stock_purchases(purchases: DataFrame, skus: DataFrame) -> DataFrame:
    """Return purchases with units waiting to be packed, joined to their SKU's handling flags."""
    in_stock = purchases.select(
        "purchase_id",
        "sku",
        "asin",
        units_in_stock().alias("stock"),
        "labeled",
        "lost",
        "pack_date",
        "notes",
    ).filter(col("stock") > 0)
    handling = skus.select(
        "sku",
        "fragile",
        "polybag",
        "ingredients",
        "non_joliet",
        col("expire").alias("expires"),
    )
    return lookup(in_stock, handling, "sku").select(
        *in_stock.columns, *handling.columns[1:]
    )


def unrestricted_asins(skus: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return SKUs whose ASIN is not flagged as hazardous or restricted in any purchase note."""
    flagged = purchases.filter(col("notes").rlike("(?i)" + "|".join(RESTRICTION_WORDS)))
    return exclude_keys(skus.filter(col("asin").isNotNull()), flagged, "asin").select(
        "sku", "asin"
    )


def stock_expiry_by_month(purchases: DataFrame) -> DataFrame:
    """Aggregate lots by SKU and expiry month, for purchases with unpacked units."""
    in_stock = purchases.filter(col("sku").isNotNull() & (units_in_stock() > 0))
    lots = in_stock.select("sku", "purchase_id", inline("expire")).filter(
        col("date").isNotNull()
    )
    return lots.groupBy("sku", trunc("date", "month").alias("month")).agg(
        F.sum(coalesce("qty", lit(0))).alias("units"),
        count_distinct("purchase_id").alias("num_purchases"),
        F.min("date").alias("first_expiry"),
    )


def _signed_units(purchases: DataFrame, sign: int) -> DataFrame:
    units = (sign * units_enroute()).alias("enroute"), (sign * units_in_stock()).alias(
        "stock"
    )
    return purchases.filter(isnotnull("sku")).select("sku", *units)


def _sum_units(units: DataFrame) -> DataFrame:
    return units.groupBy("sku").agg(
        *(F.sum(name).alias(name) for name in LEDGER_BALANCES)
    )
