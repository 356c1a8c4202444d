"""Extract typed rows from decoded marketplace responses.

An error-only result still produces a row with null values, so that it clears stale prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from shelfmargin.functions.arrays import last_element
from shelfmargin.functions.documents import get_nested_field
from shelfmargin.functions.pricing import FEE_ERROR_SENTINEL
from shelfmargin.functions.products import (
    asin_of,
    extract_sales_ranks,
    variation_parent,
)
from shelfmargin.functions.values import integer, money, non_empty
from shelfmargin.sources.responses import entries

# Maps each lowest-offer column to the fulfillment channel value used in responses.
CHANNELS = {"lowest_fba": "Amazon", "lowest_merch": "Merchant"}

_OFFERS_PATH = "entry.Product.LowestOfferListings.LowestOfferListing"


def extract_matched_products(decoded: DataFrame) -> DataFrame:
    """Return one row per product with an ASIN in the match responses.

    ``wm_id`` identifies the item for which the result's ID was requested, and ``num_found`` is the number of
    products in that result. ``seen`` orders products by response, then by position in the body.
    """
    products = col("entry.Products.Product")
    requested_id = non_empty(col("entry._Id"))
    results_df = entries(decoded, "match").select(
        "seen",
        "id_type",
        requested_id.alias("requested_id"),
        get(
            "wm_ids", array_position("requested_keys", requested_id).cast("int") - 1
        ).alias("wm_id"),
        array_size(array_compact(transform(products, asin_of))).alias("num_found"),
        products.alias("products"),
    )
    product_pos = (col("index") + 1).alias("product_pos")
    has_details = "details" in results_df.schema["products"].dataType.elementType.names
    return (
        results_df.select("*", posexplode("products").alias("index", "product"))
        .select(
            "seen.response_id",
            col("seen.position").alias("result_pos"),
            product_pos,
            "seen.fetched",
            struct("seen.*", product_pos).alias("seen"),
            "id_type",
            "requested_id",
            "wm_id",
            "num_found",
            asin_of(col("product")).alias("asin"),
            non_empty(col("product.AttributeSets.ItemAttributes.Title")).alias("title"),
            non_empty(col("product.AttributeSets.ItemAttributes.Brand")).alias("brand"),
            variation_parent(col("product.Relationships")).alias("var_parent"),
            extract_sales_ranks(col("product.SalesRankings")).alias("ranks"),
            *(["product.details.*"] if has_details else []),
        )
        .filter(col("asin").isNotNull())
    )


def competitive_prices(decoded: DataFrame) -> DataFrame:
    """Return the last new-condition price, last trade-in value and sales ranks for each buy-box result."""
    pricing = col("entry.Product.CompetitivePricing")
    prices = get_nested_field(pricing, "CompetitivePrices/CompetitivePrice")
    last_new_price = last_element(
        F.filter(prices, lambda price: price["_condition"] == "New")
    )["Price"]
    return (
        entries(decoded, "buy_box")
        .withColumn("price", last_new_price)
        .select(
            "seen",
            non_empty(col("entry._ASIN")).alias("asin"),
            coalesce(
                money(col("price.LandedPrice.Amount")),
                money(col("price.ListingPrice.Amount")),
            ).alias("comp_price"),
            money(last_element(pricing["TradeInValue"])["Amount"]).alias("trade_in"),
            extract_sales_ranks(col("entry.Product.SalesRankings")).alias("ranks"),
        )
    )


def offer_rows(decoded: DataFrame) -> DataFrame:
    """Return one row per competing offer. A result without offers produces one row with a null ``offer_pos``."""
    return (
        entries(decoded, "offers")
        .select(
            "seen",
            "entry._ASIN",
            posexplode_outer(_OFFERS_PATH).alias("index", "offer"),
        )
        .select(
            "seen",
            (col("index") + 1).alias("offer_pos"),
            non_empty(col("_ASIN")).alias("asin"),
            non_empty(_get_fulfillment_channel(col("offer"))).alias("channel"),
            _get_landed_price(col("offer")).alias("landed_price"),
        )
    )


def lowest_offers(decoded: DataFrame) -> DataFrame:
    """Return the lowest landed price per fulfillment channel for each offers result.

    A result's offers are stored in a single row, so no shuffle is needed.
    """

    def get_min_price(channel: str) -> Column:
        return array_min(
            transform(
                _OFFERS_PATH,
                lambda offer: when(
                    _get_fulfillment_channel(offer) == channel, _get_landed_price(offer)
                ),
            )
        )

    return entries(decoded, "offers").select(
        "seen",
        non_empty(col("entry._ASIN")).alias("asin"),
        *(get_min_price(channel).alias(name) for name, channel in CHANNELS.items()),
    )


def extract_offer_counts(decoded: DataFrame) -> DataFrame:
    """Count the offers in each offers result, regardless of channel or price."""
    offer_count = (
        coalesce(array_size(_OFFERS_PATH), lit(0)).cast("bigint").alias("competition")
    )
    return entries(decoded, "offers").select(
        "seen", non_empty(col("entry._ASIN")).alias("asin"), offer_count
    )


def fee_estimates(decoded: DataFrame) -> DataFrame:
    """Return the listing price and estimated fee for each fee quote. The fee is ``FEE_ERROR_SENTINEL`` on error."""
    fee = when(col("entry.error.code") != "", str(FEE_ERROR_SENTINEL)).otherwise(
        col("entry.total_fees_estimate")
    )
    return entries(decoded, "fees").select(
        "seen",
        col("entry.id_value").alias("asin"),
        money(col("entry.listing_price")).alias("my_price"),
        money(fee).alias("fees_est"),
    )


def inventory_supply(decoded: DataFrame) -> DataFrame:
    """Return the FNSKU and the available and processing quantities for each SKU in a supply response."""
    available = coalesce(integer(col("entry.InStockSupplyQuantity")), lit(0))
    supply_df = entries(decoded, "supply").select(
        "seen",
        non_empty(col("entry.SellerSKU")).alias("sku"),
        non_empty(col("entry.FNSKU")).alias("fnsku"),
        coalesce(integer(col("entry.TotalSupplyQuantity")) - available, lit(0)).alias(
            "processing"
        ),
        available.alias("available"),
    )
    return supply_df.filter(col("sku").isNotNull())


def extract_supply_levels(decoded: DataFrame) -> DataFrame:
    """Return the total marketplace ``units`` for each SKU in a supply response, skipping SKUs without a total."""
    sku = non_empty(col("entry.SellerSKU"))
    units = integer(col("entry.TotalSupplyQuantity"))
    return (
        entries(decoded, "supply")
        .select("seen", "fetched", sku.alias("sku"), units.alias("units"))
        .dropna()
    )


def report_requests(decoded: DataFrame) -> DataFrame:
    """Return one row per requested report in the ``report_requests`` responses."""
    return _extract_report_entries(
        decoded,
        "report_requests",
        status="ReportProcessingStatus",
        report_id="GeneratedReportId",
    )


def extract_finished_reports(decoded: DataFrame) -> DataFrame:
    """Return one row per finished report in the ``report_list`` responses."""
    return _extract_report_entries(decoded, "report_list", report_id="ReportId")


def _extract_report_entries(decoded: DataFrame, kind: str, **fields: str) -> DataFrame:
    fields = {"request_id": "ReportRequestId", "report_type": "ReportType", **fields}
    columns = (
        non_empty(col(f"entry.{field}")).alias(name) for name, field in fields.items()
    )
    return (
        entries(decoded, kind)
        .select("seen", *columns)
        .filter(col("request_id").isNotNull())
    )


def _get_fulfillment_channel(offer: Column) -> Column:
    return get_nested_field(offer, "Qualifiers/FulfillmentChannel")


def _get_landed_price(offer: Column) -> Column:
    return money(get_nested_field(offer, "Price/LandedPrice/Amount"))
