"""Extract and compare candidate attributes to resolve an item's ambiguous product matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from shelfmargin.functions.documents import parse_xml
from shelfmargin.functions.pack_size import pack_size
from shelfmargin.functions.products import (
    ATTRIBUTE_FIELDS,
    ATTRIBUTES,
    RANKING_FIELDS,
    RELATIONSHIP_FIELDS,
    extract_sales_ranks,
    variation_children,
    variation_parent,
)
from shelfmargin.functions.values import non_empty
from shelfmargin.operators.joins import lookup, select_by_keys
from shelfmargin.operators.matching import attach_source

INSERTED = "inserted"


def candidate_attributes(candidates: DataFrame) -> DataFrame:
    """Replace the three XML columns with parsed fields. A missing or malformed document nulls only its own fields."""
    attributes, relationships, rankings = map(
        col, ("item_attribs", "relationships", "sales_ranks")
    )
    parsed = candidates.withColumns(
        {
            "item_attribs": parse_xml(attributes, ATTRIBUTE_FIELDS),
            "relationships": parse_xml(relationships, RELATIONSHIP_FIELDS),
            "sales_ranks": parse_xml(rankings, RANKING_FIELDS),
        }
    )
    return parsed.withColumns(
        {
            **{
                name: non_empty(attributes[element])
                for name, element in ATTRIBUTES.items()
            },
            "var_parent": variation_parent(relationships),
            "var_children": when(
                relationships.isNotNull(),
                array_join(variation_children(relationships), ","),
            ),
            "ranks": when(rankings.isNotNull(), extract_sales_ranks(rankings)),
        }
    ).drop("item_attribs", "relationships", "sales_ranks")


def pack_sizes(candidates: DataFrame) -> DataFrame:
    """Add each title's pack size and a missing-title flag for each side to the ``candidate_attributes`` output."""
    sizes = transform(array("wm_name", "title"), pack_size)
    return candidates.withColumn("_sizes", sizes).select(
        *candidates.columns,
        col("_sizes")[0].alias("wm_pack"),
        col("_sizes")[1].alias("az_pack"),
        col("wm_name").isNull().alias("wm_missing"),
        col("title").isNull().alias("az_missing"),
    )


def pack_sizes_match() -> Column:
    """Return whether both titles of a ``pack_sizes`` row exist and have the same pack size, which defaults to 1."""
    same_size = coalesce("wm_pack", lit(1)) == coalesce("az_pack", lit(1))
    return same_size & ~col("wm_missing") & ~col("az_missing")


def pack_size_agreement(candidates: DataFrame) -> DataFrame:
    """Count the candidates matching each item's pack size, and include the ASIN if exactly one matches."""
    item_counts = (
        candidates.filter(col("wm_id").isNotNull())
        .groupBy("wm_id")
        .agg(
            count("*").alias("num_candidates"),
            count_if(pack_sizes_match()).alias("num_agreeing"),
            F.max(when(pack_sizes_match(), col("asin"))).alias("sole_asin"),
        )
    )
    return item_counts.withColumn(
        "sole_asin", when(col("num_agreeing") == 1, col("sole_asin"))
    )


def confirmed_matches(
    candidates: DataFrame, items: DataFrame, listings: DataFrame
) -> DataFrame:
    """Build a listing row for each candidate with a true verdict, along with its promotion ``outcome``.

    The outcome is ``no_item`` if the item is not in the catalogue, ``already_listed`` if the ASIN is listed for the
    same item, ``conflict`` if it is listed for another, and ``inserted`` otherwise. When several candidates share an
    ASIN, the lowest item id takes precedence.
    """
    confirmed = candidate_attributes(candidates.filter("verdict")).select(
        *("unique_id", "asin", "wm_id", "var_parent", "ranks"),
        col("title").alias("az_name"),
        col("brand").alias("az_brand"),
    )
    eligible = select_by_keys(candidates.filter("verdict"), items, "wm_id")
    winners = eligible.groupBy("asin").agg(
        F.min(struct("wm_id", "unique_id"))["unique_id"].alias("winner")
    )
    asin_status = winners.join(
        listings.select("asin", struct("wm_id").alias("listed")), "asin", "left"
    )
    outcome = (
        when(isnull("wm_id"), "no_item")
        .when(col("listed.wm_id") == col("wm_id"), "already_listed")
        .when(isnotnull("listed") | (col("winner") != col("unique_id")), "conflict")
        .otherwise(INSERTED)
    )
    return lookup(attach_source(confirmed, items), asin_status, "asin").select(
        *(
            "unique_id",
            "asin",
            col("requested_item").alias("wm_id"),
            outcome.alias("outcome"),
        ),
        *(
            "az_name",
            "az_brand",
            "var_parent",
            "ranks",
            "wm_name",
            "upc",
            "wm_price",
            "wm_instock",
            "free_ship",
        ),
    )
