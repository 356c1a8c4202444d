"""Extract typed rows from decoded retailer responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, split_part, struct, when

from shelfmargin.functions.values import flag, integer, money, non_empty
from shelfmargin.sources.responses import entries

ITEM_ATTRIBUTES = (
    "name",
    "price",
    "upc",
    "model",
    "brand",
    "in_stock",
    "avail_online",
    "free_ship",
    "clearance",
)


def extract_search_items(decoded: DataFrame) -> DataFrame:
    """Return one row per item in a JSON or XML search page.

    ``path`` is the searched category, or null for keyword searches.
    """
    return _extract_items(decoded, "search")


def extract_lookup_items(decoded: DataFrame) -> DataFrame:
    """Return one row per item fetched by ID, with the same schema as ``extract_search_items``."""
    return _extract_items(decoded, "lookup")


def extract_all_items(decoded: DataFrame) -> DataFrame:
    """Return the rows of ``extract_search_items`` and ``extract_lookup_items`` in a single scan of the responses."""
    return _extract_items(decoded, "search", "lookup")


def taxonomy_leaves(decoded: DataFrame) -> DataFrame:
    """Flatten each taxonomy snapshot into one row per third-level category, with its ancestors.

    The numeric ID at level n is the n-th underscore-separated token of that level's ID. A leaf is skipped
    if any of the three is not an integer. ``seen`` orders leaves by snapshot, then by position in the tree.
    """
    leaves_df = (
        entries(decoded, "taxonomy")
        .select(
            "seen",
            "entry.id",
            "entry.name",
            posexplode("entry.children.category").alias("cat_pos", "cat"),
        )
        .select("*", posexplode("cat.children.category").alias("subcat_pos", "subcat"))
        .select(
            "seen.response_id",
            "seen.fetched",
            struct("seen.*", "cat_pos", "subcat_pos").alias("seen"),
            col("subcat.id").alias("full_id"),
            _parse_id_part("id", 1).alias("dept_id"),
            non_empty(col("name")).alias("dept_name"),
            _parse_id_part("cat.id", 2).alias("cat_id"),
            non_empty(col("cat.name")).alias("cat_name"),
            _parse_id_part("subcat.id", 3).alias("subcat_id"),
            non_empty(col("subcat.name")).alias("subcat_name"),
        )
    )
    return leaves_df.dropna(subset=["dept_id", "cat_id", "subcat_id"])


def _extract_items(decoded: DataFrame, *kinds: str) -> DataFrame:
    return entries(decoded, *kinds).select(
        "response_id",
        "position",
        "fetched",
        "seen",
        when(col("kind") == "search", col("category_id")).alias("path"),
        integer(col("entry.itemId")).alias("wm_id"),
        "entry.name",
        money(col("entry.salePrice")).alias("price"),
        "entry.upc",
        col("entry.modelNumber").alias("model"),
        col("entry.brandName").alias("brand"),
        col("entry.stock").alias("in_stock"),
        flag(col("entry.availableOnline")).alias("avail_online"),
        flag(col("entry.freeShippingOver35Dollars")).cast("string").alias("free_ship"),
        flag(col("entry.clearance")).alias("clearance"),
    )


def _parse_id_part(column_name: str, level: int) -> Column:
    return integer(split_part(column_name, lit("_"), lit(level)))
