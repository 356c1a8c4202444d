import random
from datetime import date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from pyspark.sql.functions import array_join, col

from shelfmargin.functions import values as readers
from shelfmargin.functions.documents import (
    XML_SPAN_FIELDS,
    parse_xml,
    parse_xml_with_raw_elements,
)
from shelfmargin.functions.expiry import format_lot_labels, parse_lots
from shelfmargin.functions.items import upc_defect
from shelfmargin.functions.pack_size import pack_size
from shelfmargin.functions.pricing import selling_price, unit_profit
from shelfmargin.functions.times import (
    epoch_seconds,
    floor_to_minutes,
    floor_to_second,
    timestamp_literal,
)
from tests.row_by_row import parse_title_quantity
from tests.tables import make_df, collect_records


def evaluate(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return {
        row["text"]: row["value"]
        for row in collect_records(df.withColumn("value", column_fn(col("text"))))
    }


def evaluate_on_amounts(spark, expr, column_names, cases) -> list[str | None]:
    rows = [
        {name: amount and Decimal(amount) for name, amount in zip(column_names, case)}
        for case in cases
    ]
    df = make_df(
        spark, ", ".join(f"{name} decimal(12,2)" for name in column_names), rows
    )
    return [row[0] for row in df.select(expr.cast("string")).collect()]


def test_selling_price(spark):
    cases = {
        (None, None, "10.00"): "11.50",
        (None, "5.57", None): "5.57",
        ("9.00", None, None): "9.00",
        ("20.00", "19.00", "16.00"): "18.40",
        ("10.00", "12.00", "20.00"): "10.00",
        ("10.00", "12.00", None): "12.00",
        ("10.00", "12.00", "0.00"): "12.00",
        ("11.00", None, "10.00"): "11.00",
        ("0.00", "12.00", "10.00"): "11.50",
        (None, None, "10.30"): "11.84",
        (None, None, "10.10"): "11.62",
        (None, None, "9999999999.99"): None,
        ("0.00", None, None): None,
    }
    assert evaluate_on_amounts(
        spark, selling_price(), ("comp_price", "lowest_fba", "lowest_merch"), cases
    ) == [*cases.values()]


def test_unit_profit(spark):
    cases = {
        ("18.66", "9.00", "5.10"): "4.56",
        ("0.00", "9.00", "0.00"): "-9.00",
        ("18.66", "9.00", "-1.00"): None,
        ("18.66", "9.00", "-2.00"): "11.66",
        ("18.66", None, "5.10"): None,
        ("18.66", "9.00", None): None,
    }
    assert evaluate_on_amounts(
        spark, unit_profit(), ("my_price", "wm_price", "fees_est"), cases
    ) == [*cases.values()]


@pytest.mark.parametrize(
    "function, readable, unreadable",
    [
        (
            readers.whole_number,
            {"7": 7, "-07.0": -7},
            ["7.00", "2.5", "+7", " 7", "7\n", "1,200", "٧", "9" * 19],
        ),
        (readers.flag, {"TRUE": True, "False": False}, ["yes", "1", " true"]),
        (
            readers.money,
            {"3": Decimal("3.00"), "1.2345678E7": Decimal("12345678")},
            ["see cart", "NaN", "1" * 11],
        ),
        (
            readers.calendar_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "7/9/2024": date(2024, 7, 9),
                "07/09/2024": date(2024, 7, 9),
            },
            [
                "2023-02-29",
                "13/1/2024",
                "2024-7-9",
                "7/9/24",
                "2024-07-09 ",
                "0000-01-01",
                "2024",
            ],
        ),
    ],
)
def test_cell_parsers_convert_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, function, expected) == expected


def test_upc_validation(spark):
    expected = {
        "12345": None,
        "0" * 12: None,
        "1" * 13: "upc_too_long",
        "": "upc_missing",
        None: "upc_missing",
    }
    expected |= dict.fromkeys(
        ["12A", " 12", "12\n", "-12", "١٢", "x" * 13], "upc_not_numeric"
    )
    assert evaluate(spark, upc_defect, expected) == expected


def test_pack_sizes(spark):
    expected = {
        "Pencils 8ct": 8,
        "Lamp bulbs, 9W, 4 Bulbs/Pack": 4,
        "Labels, 2-1/4 x 4, 250/Box": 250,
        "Cat treats, (8)": 8,
        "Soap 3 oz 12 pack": 3,
        "Soap 3 oz\n12 pack": 12,
        "2 pack of tea with 3 pack of honey": 3,
        "SET OF 6 spoons": 6,
        "12pc tool kit": 1,
        "Beads, 99999999999999999999": None,
        "Plain mug": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, pack_size, expected) == expected


def test_pack_size_matches_reference_implementation_on_random_titles(spark):
    words = "set of pack box bag pc piece drops count CT cnt pk pck bx ea sheet pair capsule 1 23 007 , ( ) é ſet 😀"
    tokens = [*words.split(), *" " * 8, *"-\n\r\t  "]
    rng = random.Random(1)
    titles = {"".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(4000)}
    assert evaluate(spark, pack_size, titles) == {
        title: parse_title_quantity(title) for title in titles
    }


def test_pack_size_is_extracted_from_end_of_very_long_title(spark):
    expected = {
        "1 x " * 50_000 + "(7)": 7,
        "1 x\n" * 50_000 + "9 pack": 9,
        "1" * 100_000 + " x, 5": 5,
    }
    assert evaluate(spark, pack_size, expected) == expected


def test_parse_lots(spark):
    july, august = date(2017, 7, 30), date(2017, 8, 3)
    expected = {
        "7/30/2017 : 3, 8/3/17:2": [
            {"date": july, "qty": 3},
            {"date": august, "qty": 2},
        ],
        " 2017-08-03;2017-08-03:0 ": [
            {"date": august, "qty": None},
            {"date": august, "qty": 0},
        ],
    }
    expected |= dict.fromkeys(["", "  ", None], [])
    expected |= dict.fromkeys(
        [
            "soon:1",
            "8/3/17:few",
            "8/3/17:1:2",
            "8/3/17:",
            "8/3/17,",
            "2/30/17:1",
            "8/3/17:-1",
        ]
    )
    assert evaluate(spark, parse_lots, expected) == expected


def test_lot_labels_round_trip(spark):
    texts = ["07/30/2017:3, 08/03/2017, 12/31/2099:0", ""]
    actual = evaluate(
        spark, lambda text: array_join(format_lot_labels(parse_lots(text)), ", "), texts
    )
    assert actual == {text: text for text in texts}


def test_raw_xml_element_extraction_preserves_text(spark):
    texts = [" padded ", "a & <b> \"c\" 'd' ]]> $0", "two\r\nlines", "é😀"]
    documents = {
        f"<R><Item><Title>{escape(text, {'\r': '&#13;'})}</Title></Item></R>": text
        for text in texts
    }

    def extract_and_parse_title(xml_col):
        item_xml = parse_xml_with_raw_elements(
            xml_col,
            f"Item struct<{XML_SPAN_FIELDS}>",
            ["Item"],
            lambda root, extract_raw: extract_raw(root["Item"]),
        )
        return parse_xml(item_xml, "Title string")["Title"]

    assert evaluate(
        spark, extract_and_parse_title, [*documents, "<R/>", None]
    ) == documents | {"<R/>": None, None: None}


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_timestamp_arithmetic_is_independent_of_session_time_zone(
    spark, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap_ts = timestamp_literal(datetime(2024, 3, 10, 2, 39, 59, 999_999))
    result_df = spark.range(1).select(
        floor_to_second(dst_gap_ts),
        floor_to_minutes(dst_gap_ts, 5),
        floor_to_minutes(timestamp_literal(datetime(2024, 1, 1, 0, 5)), 5),
        epoch_seconds(timestamp_literal(datetime(1970, 1, 2))),
    )
    pre_epoch_df = spark.range(1).select(
        floor_to_second(timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 1)))
    )
    assert pre_epoch_df.first()[0] == datetime(1969, 12, 31, 23, 59, 59)
    expected = (
        datetime(2024, 3, 10, 2, 39, 59),
        datetime(2024, 3, 10, 2, 35),
        datetime(2024, 1, 1, 0, 5),
        86_400,
    )
    assert tuple(result_df.first()) == expected
