"""Compute a listing's selling price and profit using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, least, when

from shelfmargin.schemas import MONEY

# Premium that buyers pay for a marketplace-fulfilled (FBA) offer over a merchant-fulfilled one.
MERCHANT_MARKUP = Decimal("1.15")
# Stored as the fee when the marketplace rejects a quote request.
FEE_ERROR_SENTINEL = -1


def selling_price(
    box_markup: Decimal = MERCHANT_MARKUP, no_box_markup: Decimal = MERCHANT_MARKUP
) -> Column:
    """Compute the selling price from the ``comp_price``, ``lowest_fba`` and ``lowest_merch`` columns.

    The price is the minimum of the buy box price, the lowest FBA offer and the marked-up lowest merchant
    offer, rounded half-even to the cent. A zero price is treated as a missing offer. Without a merchant
    offer, the FBA offer takes precedence even if the buy box price is lower. ``box_markup`` applies to
    listings with a buy box and ``no_box_markup`` to those without.
    """
    buy_box_price, fba_price, merchant_price = (
        when(col(name) != 0, col(name))
        for name in ("comp_price", "lowest_fba", "lowest_merch")
    )
    markup = when(buy_box_price.isNull(), no_box_markup).otherwise(box_markup)
    price = when(merchant_price.isNull(), coalesce(fba_price, buy_box_price)).otherwise(
        least(buy_box_price, fba_price, merchant_price * markup)
    )
    return bround(price, 2).try_cast(MONEY)


def unit_profit(price: Column | None = None) -> Column:
    """Return ``price`` (default ``my_price``) minus ``wm_price`` and ``fees_est``.

    The result is null if any input is null or the fee quote was rejected.
    """
    price = col("my_price") if price is None else price
    fee = col("fees_est")
    return when(fee != FEE_ERROR_SENTINEL, price - col("wm_price") - fee).try_cast(
        MONEY
    )
