"""Test data builders for raw API responses and sheet rows. All bodies, IDs and titles are synthetic."""

import json
from datetime import datetime, timedelta

NOW = datetime(2024, 1, 31)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_response(
    response_id: int, kind: str, body: str | None, hours_ago: float = 1, **overrides
) -> dict:
    requested_format = {
        "search": "json",
        "lookup": "json",
        "fees": "json",
        "report": "tsv",
    }.get(kind, "xml")
    row = dict(
        response_id=response_id,
        kind=kind,
        format=requested_format,
        fetched=ago(hours=hours_ago),
        body=body,
    )
    return row | overrides


def xml(path: str, *content: object, **attributes: str) -> str:
    """Wrap the content in the nested elements given by ``path``, setting attributes on the outermost element."""
    tag, _, child_path = path.partition("/")
    inner = xml(child_path, *content) if child_path else "".join(map(str, content))
    return (
        f"<{tag}"
        + "".join(f' {name}="{value}"' for name, value in attributes.items())
        + f">{inner}</{tag}>"
    )


def item(wm_id: int | None, upc: str | None = "1", price: object = 1, **fields) -> dict:
    return (
        dict(
            itemId=wm_id,
            upc=upc,
            salePrice=price,
            stock="Available",
            freeShippingOver35Dollars=True,
        )
        | fields
    )


def page(*items: dict) -> str:
    return json.dumps({"totalResults": len(items), "items": items})


def tree(*leaves: tuple[str, str]) -> str:
    """Build taxonomy XML with one department and one category containing the given (id, name) leaves."""
    subcats = xml(
        "children",
        *(
            xml("category", xml("id", full_id), xml("name", name))
            for full_id, name in leaves
        ),
    )
    cat = xml("children/category", xml("id", "1_2"), xml("name", "Kitchen"), subcats)
    return xml("categories/category", xml("id", "1"), xml("name", "Home"), cat)


def ranks(*pairs: tuple[str, object]) -> str:
    return xml(
        "SalesRankings",
        *(
            xml("SalesRank", xml("ProductCategoryId", category_id), xml("Rank", rank))
            for category_id, rank in pairs
        ),
    )


def product(asin: str, title: str = "Mug", *extra_elements: str) -> str:
    identifiers = xml("Identifiers/MarketplaceASIN/ASIN", asin)
    return xml(
        "Product",
        identifiers,
        xml("AttributeSets/ItemAttributes/Title", title),
        *extra_elements,
    )


def matches(products_by_id: dict[str, list[str]]) -> str:
    return xml(
        "R",
        *(
            xml("GetMatchingProductForIdResult/Products", *products, Id=key)
            for key, products in products_by_id.items()
        ),
    )


def make_buy_box_xml(**prices: object) -> str:
    def make_result(asin: str, amount: object) -> str:
        price = xml(
            "CompetitivePrice/Price/LandedPrice/Amount", amount, condition="New"
        )
        pricing = xml("CompetitivePricing/CompetitivePrices", price)
        return xml(
            "GetCompetitivePricingForASINResult/Product",
            pricing,
            ranks(("toys", 5)),
            ASIN=asin,
        )

    return xml("R", *(make_result(asin, amount) for asin, amount in prices.items()))


def offers(asin: str, *channel_prices: tuple[str, object]) -> str:
    rows = (
        xml(
            "LowestOfferListing",
            xml("Qualifiers/FulfillmentChannel", channel),
            xml("Price/LandedPrice/Amount", amount),
        )
        for channel, amount in channel_prices
    )
    return xml(
        "R",
        xml(
            "GetLowestOfferListingsForASINResult/Product/LowestOfferListings",
            *rows,
            ASIN=asin,
        ),
    )


def fees(**quotes: tuple[object, object]) -> str:
    results = [
        dict(id_value=asin, listing_price=price, total_fees_estimate=fee)
        for asin, (price, fee) in quotes.items()
    ]
    return json.dumps({"results": results})


def make_upload_rows(sheet: str, *uploads: list[list[str | None]]) -> list[dict]:
    """Build rows for multiple uploads of one sheet. Upload n uses row IDs 100n + 1, 100n + 2 and so on."""
    return [
        dict(
            row_id=100 * upload_id + row_number,
            upload_id=upload_id,
            sheet=sheet,
            cells=cells,
        )
        for upload_id, rows in enumerate(uploads, 1)
        for row_number, cells in enumerate(rows, 1)
    ]
