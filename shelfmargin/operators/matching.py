"""Match retailer items to marketplace listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, isnotnull, isnull, lit, when

from shelfmargin.functions.items import is_available
from shelfmargin.functions.values import flag
from shelfmargin.operators.joins import lookup
from shelfmargin.operators.merge import first_and_last_per_key, incoming, upsert
from shelfmargin.sources.bodies import PRODUCT_DETAIL_PATHS

ACCEPTED = "accepted"
AMBIGUOUS = "ambiguous"

SET_BY_FIRST_MATCH = ("az_name", "az_brand", "wm_id", "wm_name", "upc")
REFRESHED_BY_MATCH = ("wm_price", "wm_instock", "free_ship", "var_parent", "ranks")
REFRESHED_IN_CANDIDATE = (
    "upc",
    "wm_name",
    "wm_price",
    "wm_model",
    "wm_brand",
    *PRODUCT_DETAIL_PATHS,
)


def route_matches(products: DataFrame) -> DataFrame:
    """Add ``route``: a product is accepted if it was requested by ASIN or is the only result for its barcode."""
    is_unambiguous = (col("id_type") == "asin") | (col("num_found") == 1)
    return products.withColumn(
        "route", when(is_unambiguous, ACCEPTED).otherwise(AMBIGUOUS)
    )


def filter_by_route(products: DataFrame, route: str) -> DataFrame:
    return products.filter(col("route") == route)


def attach_source(
    products: DataFrame, items: DataFrame, at: str | None = None
) -> DataFrame:
    """Left join each product to its source retailer item. If the item is not in the catalog, ``wm_id`` is also null.

    ``at`` names an additional join column that selects the right version when an item has multiple rows.
    """
    join_key = (
        concat(col("wm_id").cast("string"), lit(" "), col(at).cast("string"))
        if at
        else col("wm_id")
    )
    source_items = items.select(
        join_key.alias("source_key"),
        "wm_id",
        "upc",
        *(
            col(name).alias(f"wm_{name}")
            for name in ("name", "price", "model", "brand")
        ),
        is_available(col("in_stock")).alias("wm_instock"),
        flag(col("free_ship")).alias("free_ship"),
    )
    keyed_products = products.withColumn("source_key", join_key).withColumnRenamed(
        "wm_id", "requested_item"
    )
    return lookup(keyed_products, source_items, "source_key").drop("source_key")


def as_listings(accepted: DataFrame) -> DataFrame:
    """Map accepted matches to the listing columns, keeping ``seen``."""
    renamed = accepted.withColumnsRenamed({"title": "az_name", "brand": "az_brand"})
    return renamed.select(
        "asin", "seen", *SET_BY_FIRST_MATCH, *REFRESHED_BY_MATCH, _match_seen()
    )


def upsert_listings(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted matches. Existing listings get the new cost, flags and ranks, but keep their source item."""
    return apply_matches(listings, match_per_listing(accepted))


def match_per_listing(accepted: DataFrame) -> DataFrame:
    """Deduplicate by ASIN, taking insert-only columns from the first match and the rest from the latest."""
    return first_and_last_per_key(
        as_listings(accepted), "asin", "seen", SET_BY_FIRST_MATCH
    )


def apply_matches(listings: DataFrame, matches: DataFrame) -> DataFrame:
    return upsert(listings, matches, "asin", [*REFRESHED_BY_MATCH, "match_seen"])


def match_per_candidate(ambiguous: DataFrame) -> DataFrame:
    """Return the latest match for each (item, ASIN) pair, excluding unknown items."""
    unique_id = concat(col("wm_id").cast("string"), "asin").alias("unique_id")
    with_item = ambiguous.filter(isnotnull("wm_id"))
    matches = with_item.select(
        unique_id, "wm_id", "asin", "seen", *REFRESHED_IN_CANDIDATE, _match_seen()
    )
    return first_and_last_per_key(matches, "unique_id", "seen", ["wm_id", "asin"])


def upsert_candidates(
    candidates: DataFrame, matches: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Upsert the output of ``match_per_candidate`` for review. Existing candidates keep their review decision."""
    only_if = _is_unapplied() if keep_newer else None
    return upsert(
        candidates,
        matches,
        "unique_id",
        [*REFRESHED_IN_CANDIDATE, "match_seen"],
        only_if=only_if,
    )


def match_calls(responses: DataFrame) -> DataFrame:
    """Return each ``wm_id`` sent for matching and its fetch time. Includes failed calls to avoid immediate retries."""
    return responses.filter(col("kind") == "match").select(
        explode("wm_ids").alias("wm_id"), "fetched"
    )


def match_attempts(responses: DataFrame) -> DataFrame:
    """Return the time of each item's latest match attempt as ``last_matched``."""
    return (
        match_calls(responses)
        .groupBy("wm_id")
        .agg(F.max("fetched").alias("last_matched"))
    )


def match_times(accepted: DataFrame) -> DataFrame:
    """Return the ``match_to_az`` timestamp of each accepted ASIN."""
    return accepted.groupBy("asin").agg(F.max("fetched").alias("match_to_az"))


def _match_seen() -> Column:
    return col("seen").dropFields("product_pos").alias("match_seen")


def _is_unapplied() -> Column:
    """Require a strictly newer ``match_seen``, so that a redelivered match does not copy the item's newer price."""
    return isnull("match_seen") | (incoming("match_seen") > col("match_seen"))
