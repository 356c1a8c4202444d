"""Tests for parsing raw API responses. The malformed and edge-case bodies are synthetic."""

from decimal import Decimal

from shelfmargin.operators.matching import route_matches
from shelfmargin.sources import marketplace, retailer
from shelfmargin.sources.reports import parse_deduplicated_reports
from shelfmargin.sources.responses import (
    ERROR_MALFORMED,
    ERROR_NO_BODY,
    ERROR_NO_TOTAL,
    ERROR_ZERO_TOTAL,
    classify_responses,
    decode,
)
from tests.samples import (
    item,
    matches,
    offers,
    page,
    product,
    ranks,
    make_response,
    tree,
    xml,
)
from tests.tables import make_df, collect_records, values

ERROR_CODE_CASES = [
    ("search", "json", '{"totalResults": 3}', None),
    ("search", "json", '{"errors": [], "totalResults": "3"}', None),
    ("search", "json", None, ERROR_NO_BODY),
    ("search", "json", "", ERROR_MALFORMED),
    ("search", "json", '{"totalResults": 3, "items": [', ERROR_MALFORMED),
    ("search", "json", '{"totalResults": 3} and more', ERROR_MALFORMED),
    ("search", "json", "{'totalResults': 3}", ERROR_MALFORMED),
    (
        "search",
        "json",
        '{"errors": [{"code": 4003}, {"code": 1}], "totalResults": 3}',
        "4003",
    ),
    (
        "search",
        "json",
        "<errors><error/><error><code>503</code></error><error><code>1</code></error></errors>",
        "503",
    ),
    ("search", "json", "[]", ERROR_NO_TOTAL),
    ("search", "json", "null", ERROR_NO_TOTAL),
    ("search", "json", '{"errors": [{"code": 1}, "x"], "items": 5}', "1"),
    ("search", "json", '{"totalResults": "many"}', ERROR_NO_TOTAL),
    ("search", "json", '{"totalResults": 0}', ERROR_ZERO_TOTAL),
    (
        "search",
        "xml",
        '<?xml version="1.0"?>\n<!-- <a> --><r><totalResults>3</totalResults></r >\n<!-- end -->',
        None,
    ),
    ("search", "xml", "<r><totalResults>3</totalResults></r>and more", ERROR_MALFORMED),
    (
        "search",
        "xml",
        "<r><totalResults>3</totalResults></r><r><totalResults>4</totalResults></r>",
        ERROR_MALFORMED,
    ),
    ("search", "xml", "<r/>\n<r><totalResults>3</totalResults></r>", ERROR_MALFORMED),
    ("search", "xml", "<r><totalResults>3</totalResults></r></r>", ERROR_MALFORMED),
    (
        "search",
        "xml",
        '<r a="/>"><r></r><!-- </r> --><![CDATA[</r>]]><totalResults>3</totalResults></r>',
        None,
    ),
    ("search", "xml", '{"totalResults": 3}', ERROR_MALFORMED),
    ("search", "xml", "<r/>", ERROR_NO_TOTAL),
    (
        "search",
        "xml",
        "<r><items><error><code>1</code></error></items><totalResults>0</totalResults></r>",
        ERROR_ZERO_TOTAL,
    ),
    ("lookup", "json", "{}", None),
    ("lookup", "json", "<html>busy</html>", ERROR_MALFORMED),
    ("search", "json", "<html>busy</html>", ERROR_NO_TOTAL),
    ("taxonomy", "xml", "<categories><category>", ERROR_MALFORMED),
    (
        "match",
        "xml",
        '<m:R xmlns:m="urn:x"><m:Error><m:Code>Throttled</m:Code></m:Error></m:R>',
        "Throttled",
    ),
    ("match", "xml", "<R><Error/></R>", "Error"),
    ("match", "xml", "<R></R><R></R>", ERROR_MALFORMED),
    ("match", "xml", "<R><Relationships a='</R>", ERROR_MALFORMED),
    (
        "match",
        "xml",
        "<R><GetMatchingProductForIdResult><Error/></GetMatchingProductForIdResult></R>",
        None,
    ),
    ("fees", "json", '{"results": [{"error": {"code": "Refused"}}]}', None),
    ("fees", "json", '{"errors": [{"code": "Throttled"}]}', "Throttled"),
    ("fees", "json", "<html>busy</html>", ERROR_MALFORMED),
]


def decode_responses(spark, *responses):
    return decode(
        make_df(spark, "responses", responses), *{row["kind"] for row in responses}
    )


def test_decode_and_classify_return_same_error_codes(spark):
    rows = [
        make_response(i, kind, body, format=fmt)
        for i, (kind, fmt, body, _) in enumerate(ERROR_CODE_CASES)
    ]
    expected = [(i, case[-1]) for i, case in enumerate(ERROR_CODE_CASES)]
    assert (
        values(decode_responses(spark, *rows), "response_id", "error_code") == expected
    )
    assert (
        values(
            classify_responses(make_df(spark, "responses", rows)),
            "response_id",
            "error_code",
        )
        == expected
    )


def test_xml_body_for_json_request_is_malformed_and_has_no_total(spark):
    responses_df = make_df(
        spark,
        "responses",
        [make_response(1, "search", "<r><totalResults>3</totalResults></r>")],
    )
    assert values(classify_responses(responses_df), "error_code", "total_results") == [
        (ERROR_MALFORMED, None)
    ]


def test_valid_entries_keep_their_positions_among_malformed_entries(spark):
    first = item(1, freeShippingOver35Dollars="TRUE")
    last = item(2, name={"a": 1}, freeShippingOver35Dollars="maybe")
    fees_body = '{"errors": 0, "results": [7, {"id_value": "A", "listing_price": 1.10, "error": "none"}]}'
    decoded_df = decode_responses(
        spark,
        make_response(1, "search", page(first, "x", None, [], last)),
        make_response(2, "fees", fees_body),
    )
    items = values(
        retailer.extract_search_items(decoded_df), "position", "wm_id", "free_ship"
    )
    assert items == [
        (1, 1, "true"),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, 2, None),
    ]
    estimates = values(
        marketplace.fee_estimates(decoded_df), "seen.position", "asin", "my_price"
    )
    assert estimates == [(1, None, None), (2, "A", Decimal("1.10"))]


def test_product_xml_fragments_are_preserved(spark):
    inner_xml = '<p:Title>a &lt; b</p:Title><Size unit="in > cm"><Deep><![CDATA[</p:ItemAttributes>]]></Deep></Size>'
    attributes = f'<p:ItemAttributes xml:lang="en">{inner_xml}<!-- <SalesRankings> --></p:ItemAttributes >'
    relationships = (
        "<Relationships><Other><Relationships>x</Relationships></Other></Relationships>"
    )
    identifiers = xml("Identifiers/MarketplaceASIN/ASIN", "A")
    product_xml = xml(
        "Product",
        xml("Elsewhere/SalesRankings", 1),
        identifiers,
        xml("AttributeSets", attributes),
        relationships,
    )
    body = matches(
        {"1": [product_xml, product("B", "Mug", "<SalesRankings/>")]}
    ).replace("<R>", '<R xmlns:p="u" xmlns:q="v">')
    products_df = marketplace.extract_matched_products(
        decode_responses(spark, make_response(1, "match", body))
    )
    assert values(
        products_df, "asin", "title", "item_attribs", "relationships", "sales_ranks"
    ) == [
        (
            "A",
            "a < b",
            attributes.replace(" xml:", ' xmlns:p="u" xml:'),
            relationships,
            None,
        ),
        ("B", "Mug", xml("ItemAttributes/Title", "Mug"), None, "<SalesRankings/>"),
    ]


def test_report_fails_only_on_missing_body_or_error_document(spark):
    bodies = [
        "sku\nA",
        "",
        "<odd header>\tsku",
        None,
        "<R><Error><Code>Denied</Code></Error></R>",
    ]
    classified_df = classify_responses(
        make_df(
            spark,
            "responses",
            [make_response(i, "report", b) for i, b in enumerate(bodies)],
        )
    )
    assert [code for _, code in values(classified_df, "response_id", "error_code")] == [
        None,
        None,
        None,
        ERROR_NO_BODY,
        "Denied",
    ]


def test_unparseable_value_becomes_null_without_failing_the_page(spark):
    json_body = page(
        item(1, " 12", "see cart", name=""), item("x", 12, 2.5, clearance="maybe")
    )
    xml_body = """<r>
        <totalResults> 2 </totalResults>
        <items>
            <item><itemId>1</itemId><name/><salePrice>see cart</salePrice><upc> 12</upc></item>
            <item><itemId>x</itemId><salePrice>2.5</salePrice><upc>12</upc><clearance>maybe</clearance></item>
        </items>
    </r>"""
    pages_df = decode_responses(
        spark,
        make_response(1, "search", json_body),
        make_response(2, "search", xml_body, format="xml"),
    )
    items_df = retailer.extract_search_items(pages_df)
    assert values(
        items_df,
        "response_id",
        "position",
        "wm_id",
        "name",
        "price",
        "upc",
        "clearance",
    ) == [
        (1, 1, 1, "", None, " 12", None),
        (1, 2, None, None, Decimal("2.50"), "12", None),
        (2, 1, 1, None, None, " 12", None),
        (2, 2, None, None, Decimal("2.50"), "12", None),
    ]


def test_taxonomy_leaves_without_integer_ids_are_skipped(spark):
    snapshot = make_response(
        1,
        "taxonomy",
        tree(("1_2_3", "Mugs"), ("1_2_x", "Odd"), ("1_2", "Short"), ("9_9_4", "")),
    )
    leaves_df = retailer.taxonomy_leaves(decode_responses(spark, snapshot))
    expected = [("1_2_3", 1, 2, 3, "Mugs"), ("9_9_4", 1, 2, 4, None)]
    assert (
        values(leaves_df, "full_id", "dept_id", "cat_id", "subcat_id", "subcat_name")
        == expected
    )


def test_products_without_asin_occupy_a_position_but_do_not_make_a_match_ambiguous(
    spark,
):
    body = matches(
        {
            "00": [],
            "01": [product(""), product("A")],
            "02": [product("B"), product("C")],
        }
    )
    request_fields = dict(requested_keys=["01", "01", "02"], wm_ids=[7, 8])
    decoded_df = decode_responses(
        spark,
        make_response(1, "match", body, **request_fields),
        make_response(2, "match", body, id_type="asin"),
    )
    routed_df = route_matches(marketplace.extract_matched_products(decoded_df))
    assert values(
        routed_df,
        "response_id",
        "result_pos",
        "product_pos",
        "requested_id",
        "wm_id",
        "asin",
        "route",
    ) == [
        (1, 2, 2, "01", 7, "A", "accepted"),
        (1, 3, 1, "02", None, "B", "ambiguous"),
        (1, 3, 2, "02", None, "C", "ambiguous"),
        (2, 2, 2, "01", None, "A", "accepted"),
        (2, 3, 1, "02", None, "B", "accepted"),
        (2, 3, 2, "02", None, "C", "accepted"),
    ]


def test_buy_box_uses_last_new_price_and_falls_back_from_landed_to_listing_price(spark):
    prices = (
        xml("CompetitivePrice/Price/LandedPrice/Amount", 1, condition="New"),
        xml("CompetitivePrice/Price/ListingPrice/Amount", 2, condition="New"),
        xml("CompetitivePrice/Price/LandedPrice/Amount", 3, condition="new"),
    )
    pricing = xml(
        "CompetitivePricing",
        xml("CompetitivePrices", *prices),
        *(xml("TradeInValue/Amount", n) for n in (5, 4)),
    )
    body = xml(
        "R",
        xml(
            "GetCompetitivePricingForASINResult/Product",
            pricing,
            ranks(*zip("abcde", [1, "n/a", 3, 4, 5])),
            ASIN="A",
        ),
        xml("GetCompetitivePricingForASINResult/Error/Code", "Unknown", ASIN="B"),
    )
    prices_df = marketplace.competitive_prices(
        decode_responses(spark, make_response(1, "buy_box", body))
    )
    assert values(prices_df, "asin", "comp_price", "trade_in", "ranks.rank") == [
        ("A", 2, 4, [1, None, 3, 4]),
        ("B", None, None, []),
    ]


def test_lowest_offers_compare_numerically_and_ignore_unknown_channels(spark):
    body = offers(
        "A",
        ("Merchant", "10"),
        ("Merchant", "9.5"),
        ("Merchant", ""),
        ("merchant", 1),
        ("Pickup", 1),
    )
    decoded_df = decode_responses(
        spark,
        make_response(1, "offers", body),
        make_response(2, "offers", offers("B", ("Amazon", 0), ("Amazon", 3))),
    )
    expected = [("A", None, Decimal("9.5")), ("B", 0, None)]
    assert (
        values(
            marketplace.lowest_offers(decoded_df), "asin", "lowest_fba", "lowest_merch"
        )
        == expected
    )


def test_each_report_is_parsed_using_its_own_header(spark):
    first = make_response(
        1, "report", 'quantity\tnote\tsku\r\n2\tx\t"A \r\n\r\nmany\r\n'
    )
    reports = [
        first,
        first,
        make_response(2, "report", "price\tasin\n1.5\tB\n1.5\tB"),
        make_response(3, "report", None),
    ]
    assert [
        tuple(row.values())
        for row in collect_records(
            parse_deduplicated_reports(make_df(spark, "responses", reports)).orderBy(
                1, 2
            )
        )
    ] == [
        (1, 2, '"A ', None, None, 2),
        (1, 4, None, None, None, None),
        (2, 2, None, "B", Decimal("1.5"), None),
        (2, 3, None, "B", Decimal("1.5"), None),
    ]
