"""Product families: listings that are variants of one product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, count, explode, lit

from shelfmargin.functions.documents import parse_xml
from shelfmargin.functions.products import (
    RELATIONSHIP_FIELDS,
    variation_children,
    variation_parent,
)
from shelfmargin.operators.graph import connected_components
from shelfmargin.operators.joins import lookup


def variation_links(listings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return an edge from each ``asin`` to every ``relative`` it references as a variation parent or child."""
    related_asins = parse_xml(
        col("relationships"),
        RELATIONSHIP_FIELDS,
        lambda relationships: array_append(
            variation_children(relationships), variation_parent(relationships)
        ),
    )
    links = candidates.select(
        "asin", explode(related_asins).alias("relative")
    ).unionByName(listings.select("asin", col("var_parent").alias("relative")))
    return links.filter(col("relative") != "")


def variation_families(listings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the family id and size for every known or linked ASIN. The id is the family's smallest ASIN."""
    members = connected_components(variation_links(listings, candidates)).toDF(
        "asin", "component"
    )
    families = members.groupBy("component").agg(
        F.min("asin").alias("family_id"), count("*").alias("family_size")
    )
    known_asins = (
        listings.select("asin").unionByName(candidates.select("asin")).distinct()
    )
    return known_asins.join(
        lookup(members, families, "component", "inner"), "asin", "full"
    ).select(
        "asin",
        coalesce("family_id", "asin").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )
