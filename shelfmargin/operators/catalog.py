"""The retailer's catalogue: item loading, barcode validation and lookups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    col,
    create_map,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    transform,
    when,
)

from shelfmargin.functions.arrays import coalesce_to_empty_array
from shelfmargin.functions.items import is_available, pad_upc, padded_upc, upc_defect
from shelfmargin.functions.values import integer
from shelfmargin.operators.merge import incoming, latest_per_key, upsert
from shelfmargin.operators.ordering import with_previous
from shelfmargin.schemas import MONEY, SEEN
from shelfmargin.sources.responses import filter_successful
from shelfmargin.sources.retailer import ITEM_ATTRIBUTES


def clean_upcs(observations: DataFrame) -> DataFrame:
    """Pad valid barcodes in search results, and set ``reject_reason`` on items to exclude from the catalogue."""
    reason = when(col("wm_id").isNull(), "no_item_id").otherwise(upc_defect(col("upc")))
    return observations.withColumns(
        {"sent_upc": col("upc"), "reject_reason": reason}
    ).withColumn(
        "upc", when(col("reject_reason").isNull(), padded_upc(col("sent_upc")))
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest attributes and latest non-null category for each item in search or lookup results."""
    category_seen = when(col("path").isNotNull(), col("seen"))
    return (
        observations.filter(col("wm_id").isNotNull())
        .groupBy("wm_id")
        .agg(
            max_by(
                struct(col("seen").alias("item_seen"), "fetched", *ITEM_ATTRIBUTES),
                "seen",
            ).alias("item"),
            max_by(struct(col("seen").alias("path_seen"), "path"), category_seen).alias(
                "category"
            ),
        )
        .select("wm_id", "item.*", "category.*")
    )


def upsert_items(items: DataFrame, sightings: DataFrame) -> DataFrame:
    """Upsert ``get_latest_observations`` rows into the catalogue, keeping the stored ``path`` if the new is null."""
    has_path = incoming("path").isNotNull()
    category_updates = {
        "path": when(has_path, incoming("path")).otherwise(col("path")),
        "path_seen": when(has_path, incoming("path_seen")).otherwise(
            expr(stored_seen_sql("path_seen"))
        ),
    }
    return upsert(
        items,
        sightings,
        "wm_id",
        ["item_seen", "fetched", *ITEM_ATTRIBUTES],
        computed=category_updates,
    )


def purge_bad_upcs(items: DataFrame) -> DataFrame:
    """Drop items with a non-numeric barcode. Items with a null barcode are kept."""
    return items.filter(col("upc").isNull() | pad_upc(col("upc")))


def select_unique_upc_items(items: DataFrame, *columns: str) -> DataFrame:
    """Select ``upc``, ``wm_id`` and the given columns for items with a unique barcode."""
    return (
        items.filter(col("upc").isNotNull())
        .groupBy("upc")
        .agg(
            F.count("*").alias("_holders"),
            *(F.max(name).alias(name) for name in ("wm_id", *columns)),
        )
        .filter(col("_holders") == 1)
        .drop("_holders")
    )


def flag_duplicate_upcs(items: DataFrame) -> DataFrame:
    """Set ``dup`` on every item that shares its barcode, since a match could belong to any of them.

    Placeholder barcodes cover a large share of the catalogue, so the flag is joined back on item id to avoid skew.
    """
    unique_items = select_unique_upc_items(items).select(
        "wm_id", lit(True).alias("_sole")
    )
    is_duplicate = col("upc").isNotNull() & col("_sole").isNull()
    return (
        items.join(unique_items, "wm_id", "left")
        .withColumn("dup", is_duplicate)
        .drop("_sole")
    )


def stalest_items(items: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` least recently fetched items, numbered from 1. Items never fetched sort last."""
    order = [col("fetched").asc_nulls_last(), "wm_id"]
    position = row_number().over(Window.orderBy(*order))
    return (
        items.orderBy(*order)
        .limit(count)
        .select("wm_id", position.alias("position"), *_summary_columns(lit(True)))
    )


def select_items(items: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per distinct requested ``wm_id``, with a ``found`` flag and the item's summary columns."""
    found = col("found").isNotNull()
    joined = (
        ids.select("wm_id")
        .distinct()
        .join(items.withColumn("found", lit(True)), "wm_id", "left")
    )
    return joined.select("wm_id", found.alias("found"), *_summary_columns(found))


def key_discrepancies(responses: DataFrame) -> DataFrame:
    """Return the item ids that are ``missing`` or ``extra`` in each lookup response, relative to its request."""
    requested = coalesce_to_empty_array(array_compact("wm_ids"))
    returned = coalesce_to_empty_array(
        array_compact(transform("lookup.itemId", integer))
    )
    discrepancies = create_map(
        lit("missing"),
        array_except(requested, returned),
        lit("extra"),
        array_except(returned, requested),
    )
    return (
        filter_successful(responses, "lookup")
        .select("response_id", explode(discrepancies).alias("side", "ids"))
        .select("response_id", explode("ids").alias("wm_id"), "side")
        .distinct()
    )


def price_history(observations: DataFrame) -> DataFrame:
    """Return the latest non-null ``price`` for each item and ``fetched`` timestamp."""
    prices = observations.select("wm_id", "fetched", "price", "seen").dropna(
        subset=["wm_id", "price"]
    )
    return latest_per_key(prices, ["wm_id", "fetched"], "seen").drop("seen")


def price_changes(observations: DataFrame) -> DataFrame:
    """Return one row for each change in an item's price between consecutive fetch times."""
    lagged = with_previous(
        price_history(observations),
        {"previous": struct("fetched", "price")},
        ["fetched"],
        ["wm_id"],
    )
    return lagged.filter(col("price") != col("previous.price")).select(
        "wm_id",
        "fetched",
        col("previous.fetched").alias("previous_fetched"),
        col("previous.price").alias("old_price"),
        col("price").alias("new_price"),
        (col("price") - col("previous.price")).try_cast(MONEY).alias("price_change"),
    )


def stored_seen_sql(seen_col: str) -> str:
    """Build SQL for when a stored value was observed. If unknown, it sorts first among those with its fetch time."""
    return f"coalesce({seen_col}, cast(struct(fetched, null, null) AS {SEEN}))"


def _summary_columns(found: Column) -> list[Column | str]:
    in_stock = when(found, is_available(col("in_stock")))
    return [
        "name",
        "price",
        "upc",
        "model",
        "brand",
        in_stock.alias("in_stock"),
        "free_ship",
    ]
