"""Schemas and extractors for marketplace product attributes, variation relationships and sales ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, struct, transform

from shelfmargin.functions.arrays import coalesce_to_empty_array
from shelfmargin.functions.documents import get_nested_field
from shelfmargin.functions.values import integer, non_empty

MAX_RANKS = 4

# Maps each product attribute's column name to its XML element.
ATTRIBUTES = {
    "title": "Title",
    "model": "Model",
    "part_number": "PartNumber",
    "item_part_number": "ItemPartNumber",
    "brand": "Brand",
    "manufacturer": "Manufacturer",
    "label": "Label",
    "publisher": "Publisher",
    "package_quantity": "PackageQuantity",
    "number_of_items": "NumberOfItems",
}

IDENTIFIER_FIELDS = "Identifiers struct<MarketplaceASIN struct<ASIN string>>"
ATTRIBUTE_FIELDS = ", ".join(f"{element} string" for element in ATTRIBUTES.values())
RELATIONSHIP_FIELDS = f"VariationParent struct<{IDENTIFIER_FIELDS}>, VariationChild array<struct<{IDENTIFIER_FIELDS}>>"
RANKING_FIELDS = "SalesRank array<struct<ProductCategoryId string, Rank string>>"


def asin_of(product: Column) -> Column:
    return non_empty(get_nested_field(product, "Identifiers/MarketplaceASIN/ASIN"))


def variation_parent(relationships: Column) -> Column:
    return asin_of(relationships["VariationParent"])


def variation_children(relationships: Column) -> Column:
    return coalesce_to_empty_array(
        array_compact(transform(relationships["VariationChild"], asin_of))
    )


def extract_sales_ranks(rankings: Column) -> Column:
    """Return the first ``MAX_RANKS`` sales ranks in document order, or an empty array if there are none."""
    return coalesce_to_empty_array(
        transform(
            F.slice(rankings["SalesRank"], 1, MAX_RANKS),
            lambda rank: struct(
                non_empty(rank["ProductCategoryId"]).alias("category_id"),
                integer(rank["Rank"]).alias("rank"),
            ),
        )
    )
