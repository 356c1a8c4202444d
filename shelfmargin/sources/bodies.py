"""Schemas for retailer and marketplace API responses, and expressions that parse the ``body`` column.

Each expression returns null for a malformed body. Otherwise it returns a struct with an ``entries`` array and a
``header``, which holds the error ``code``, the search result ``total`` and an ``other_format`` flag for bodies
that are not in the requested format. The expressions are large, so each is built once and cached.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from shelfmargin.functions.documents import (
    XML_SPAN_FIELDS,
    RawXmlExtractor,
    get_nested_field,
    parse_json,
    parse_xml,
    parse_xml_with_raw_elements,
)
from shelfmargin.functions.products import (
    IDENTIFIER_FIELDS,
    RANKING_FIELDS,
    RELATIONSHIP_FIELDS,
)
from shelfmargin.functions.values import integer, non_empty

RETAILER_KINDS = ("search", "lookup", "taxonomy")
# Paths of the matched product elements that are also preserved as raw XML, keyed by output field name.
PRODUCT_DETAIL_PATHS = {
    "item_attribs": "AttributeSets/ItemAttributes",
    "relationships": "Relationships",
    "sales_ranks": "SalesRankings",
}


@dataclass(frozen=True)
class EntrySpec:
    """The path from a body's root to its repeated entries, and the schema of each entry."""

    path: str
    fields: str

    @property
    def declaration(self) -> str:
        *parents, array_field = self.path.split("/")
        ddl = f"{array_field} array<struct<{self.fields}>>"
        for parent in reversed(parents):
            ddl = f"{parent} struct<{ddl}>"
        return ddl


_ITEM_ELEMENTS = (
    "itemId",
    "name",
    "salePrice",
    "upc",
    "modelNumber",
    "brandName",
    "stock",
    "availableOnline",
    "freeShippingOver35Dollars",
    "clearance",
)
_ITEM_SCHEMA = ", ".join(f"{element} string" for element in _ITEM_ELEMENTS)
_CATEGORY_TREE_SCHEMA = """id string, name string, children struct<category array<struct<
    id string, name string, children struct<category array<struct<id string, name string>>>>>>"""
_AMOUNT_SCHEMA = "struct<Amount string>"
_MARKETPLACE_ERROR_SCHEMA = "Error struct<Code string>"

JSON_ENTRY_SPECS = {
    "search": EntrySpec("items", _ITEM_SCHEMA),
    "lookup": EntrySpec("items", _ITEM_SCHEMA),
    "taxonomy": EntrySpec("category", _CATEGORY_TREE_SCHEMA),
    "fees": EntrySpec(
        "results",
        "id_value string, listing_price string, total_fees_estimate string, error struct<code string>",
    ),
}
XML_ENTRY_SPECS = {
    "search": EntrySpec("items/item", _ITEM_SCHEMA),
    "lookup": EntrySpec("items/item", _ITEM_SCHEMA),
    "taxonomy": EntrySpec("category", _CATEGORY_TREE_SCHEMA),
    "match": EntrySpec(
        "GetMatchingProductForIdResult",
        f"""_Id string, Products struct<Product array<struct<
            {IDENTIFIER_FIELDS}, AttributeSets struct<ItemAttributes struct<{XML_SPAN_FIELDS}, Title string, Brand string>>,
            Relationships struct<{XML_SPAN_FIELDS}, {RELATIONSHIP_FIELDS}>,
            SalesRankings struct<{XML_SPAN_FIELDS}, {RANKING_FIELDS}>>>>""",
    ),
    "buy_box": EntrySpec(
        "GetCompetitivePricingForASINResult",
        f"""_ASIN string, Product struct<SalesRankings struct<{RANKING_FIELDS}>, CompetitivePricing struct<
            TradeInValue array<{_AMOUNT_SCHEMA}>, CompetitivePrices struct<CompetitivePrice array<struct<
                _condition string, Price struct<LandedPrice {_AMOUNT_SCHEMA}, ListingPrice {_AMOUNT_SCHEMA}>>>>>>""",
    ),
    "offers": EntrySpec(
        "GetLowestOfferListingsForASINResult",
        f"""_ASIN string, Product struct<LowestOfferListings struct<LowestOfferListing array<struct<
            Qualifiers struct<FulfillmentChannel string>, Price struct<LandedPrice {_AMOUNT_SCHEMA}>>>>>""",
    ),
    "supply": EntrySpec(
        "ListInventorySupplyResult/InventorySupplyList/member",
        "SellerSKU string, FNSKU string, InStockSupplyQuantity string, TotalSupplyQuantity string",
    ),
    "report_requests": EntrySpec(
        "GetReportRequestListResult/ReportRequestInfo",
        "ReportRequestId string, ReportType string, ReportProcessingStatus string, GeneratedReportId string",
    ),
    "report_list": EntrySpec(
        "GetReportListResult/ReportInfo",
        "ReportRequestId string, ReportType string, ReportId string",
    ),
}
# Matches nothing in any body, so the parser skips everything but the header.
_EMPTY_ENTRY_SPEC = EntrySpec("no_entries", "no_fields string")


@cache
def read_body(kind: str, details: bool = True) -> Column:
    """Parse the header and entries of a response of the given kind.

    If ``details`` is true, matched products also include the raw XML at ``PRODUCT_DETAIL_PATHS``.
    """
    if kind in RETAILER_KINDS:
        return _parse_retailer_body(JSON_ENTRY_SPECS[kind], XML_ENTRY_SPECS[kind])
    if kind == "match" and details:
        return _parse_match_xml(XML_ENTRY_SPECS[kind])
    return (
        _parse_marketplace_xml(XML_ENTRY_SPECS[kind])
        if kind in XML_ENTRY_SPECS
        else _parse_json_body(JSON_ENTRY_SPECS[kind])
    )


@cache
def read_header() -> Column:
    """Parse only the header of a response of any kind."""
    xml_header = _parse_marketplace_xml(_EMPTY_ENTRY_SPEC)["header"]
    # Reports are plain text and count as failed only if an XML error document was returned instead.
    text_header = coalesce(
        when(col("body").startswith("<"), xml_header),
        _build_header(lit(None), lit(None)),
    )
    return (
        when(
            col("kind").isin(*RETAILER_KINDS),
            _parse_retailer_body(_EMPTY_ENTRY_SPEC, _EMPTY_ENTRY_SPEC)["header"],
        )
        .when(col("format") == "json", _parse_json_body(_EMPTY_ENTRY_SPEC)["header"])
        .when(col("format") == "xml", xml_header)
        .otherwise(text_header)
    )


def _parse_retailer_body(json_spec: EntrySpec, xml_spec: EntrySpec) -> Column:
    """Parse a retailer body with an XML fallback, since some errors arrive as XML even when JSON was requested."""
    return coalesce(
        when(col("format") == "json", _parse_json_body(json_spec)),
        _parse_retailer_xml(xml_spec),
    )


def _parse_json_body(spec: EntrySpec) -> Column:
    def extract_document(root: Column) -> Column:
        header = _build_header(get(root["errors"], 0)["code"], root["totalResults"])
        return _build_document(header, get_nested_field(root, spec.path))

    schema = (
        f"errors array<struct<code string>>, totalResults string, {spec.declaration}"
    )
    return parse_json(col("body"), schema, extract_document)


def _parse_retailer_xml(spec: EntrySpec) -> Column:
    def extract_document(root: Column) -> Column:
        error_codes = F.filter(
            flatten(array_compact(root["error"]["code"])), lambda code: code != ""
        )
        entries = get_nested_field(root, spec.path)
        if spec.fields == _ITEM_SCHEMA:
            entries = transform(entries, _nullify_empty_elements)
        return _build_document(
            _build_header(
                get(error_codes, 0), root["totalResults"], col("format") == "json"
            ),
            entries,
        )

    schema = f"error array<struct<code array<string>>>, totalResults string, {spec.declaration}"
    return parse_xml(col("body"), schema, extract_document)


def _parse_marketplace_xml(spec: EntrySpec) -> Column:
    def extract_document(root: Column) -> Column:
        return _build_document(
            _parse_marketplace_header(root), get_nested_field(root, spec.path)
        )

    return parse_xml(
        col("body"),
        f"{_MARKETPLACE_ERROR_SCHEMA}, {spec.declaration}",
        extract_document,
    )


def _parse_match_xml(spec: EntrySpec) -> Column:
    def extract_document(root: Column, extract_raw_xml: RawXmlExtractor) -> Column:
        def with_details(product: Column) -> Column:
            details = (
                extract_raw_xml(get_nested_field(product, path)).alias(name)
                for name, path in PRODUCT_DETAIL_PATHS.items()
            )
            return product.withField("details", struct(*details))

        def with_detailed_products(result: Column) -> Column:
            return result.withField(
                "Products.Product",
                transform(get_nested_field(result, "Products/Product"), with_details),
            )

        return _build_document(
            _parse_marketplace_header(root),
            transform(get_nested_field(root, spec.path), with_detailed_products),
        )

    tags = [path.rpartition("/")[2] for path in PRODUCT_DETAIL_PATHS.values()]
    return parse_xml_with_raw_elements(
        col("body"),
        f"{_MARKETPLACE_ERROR_SCHEMA}, {spec.declaration}",
        tags,
        extract_document,
    )


def _parse_marketplace_header(root: Column) -> Column:
    error = root["Error"]
    return _build_header(
        when(error.isNotNull(), coalesce(non_empty(error["Code"]), lit("Error"))),
        lit(None),
    )


def _build_header(
    error_code: Column, total: Column, other_format: Column | bool = False
) -> Column:
    return struct(
        error_code.alias("code"),
        integer(total).alias("total"),
        lit(other_format).alias("other_format"),
    )


def _build_document(header: Column, entries: Column) -> Column:
    return struct(header.alias("header"), entries.alias("entries"))


def _nullify_empty_elements(item: Column) -> Column:
    """Convert an XML item's empty elements to null. In JSON items, an empty string is a valid value."""
    return struct(
        *(non_empty(item[element]).alias(element) for element in _ITEM_ELEMENTS)
    )
