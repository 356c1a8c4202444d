"""Write a fuzzed copy of the generated tables with many more edge cases. All corruption is synthetic.

Keys stay non-null and unique, apart from redelivered rows, which remain exact duplicates. Any other value may
become null, empty, whitespace-padded or equal to another row's value. Bodies also get edge-case values and
equivalent XML serializations.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import ago
from tests.tables import SOURCE_TABLES

NON_NULL_COLUMNS = {
    "responses": {"kind", "format", "fetched"},
    "sheet_rows": {"upload_id", "sheet", "cells"},
    "candidates": {"asin"},
    "departments": {"dept_name"},
}
DOCUMENT_COLUMNS = {"body", "item_attribs", "relationships", "sales_ranks"}
BOUNDARY_TIMESTAMPS = [ago(hours=hours) for hours in (24, 42, 48, 96, 720)]
EDGE_CASE_STRINGS = ["", " ", "0", 'say "é",\r\nthen \\ <&>', "😀", "�", "4003"]


def fuzz_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name in SOURCE_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        key, *columns = table.column_names
        rows = list({row[key]: row for row in table.to_pylist()}.values())
        for column in columns:
            _fuzz_column(
                rng, rows, column, nullable=column not in NON_NULL_COLUMNS.get(name, ())
            )
        if name in ("responses", "stamp_events", "api_calls"):
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _fuzz_column(
    rng: random.Random, rows: list[dict], column: str, nullable: bool
) -> None:
    hot_values = [row[column] for row in rng.choices(rows, k=5)]
    for row in rows:
        value = row[column]
        if column in DOCUMENT_COLUMNS:
            row[column] = value and _fuzz_document(
                rng, value, restructure=column == "body"
            )
        elif column == "cells":
            row[column] = [
                _pick_edge_case(rng, cell) if rng.random() < 0.01 else cell
                for cell in value
            ]
        elif column not in ("kind", "format", "sheet") and rng.random() < 0.12:
            replacement = rng.choice(
                [_pick_edge_case(rng, value), rng.choice(hot_values)]
            )
            row[column] = value if replacement is None and not nullable else replacement


def _pick_edge_case(rng: random.Random, value):
    match value:
        case bool():
            choices = [not value]
        case str():
            choices = [
                f" {value}",
                f"{value} ",
                f"{value}\n",
                value.swapcase(),
                rng.choice(EDGE_CASE_STRINGS),
                "",
            ]
        case int() | Decimal():
            choices = [type(value)(0), type(value)(-1), -value]
        case datetime():
            choices = [
                rng.choice(BOUNDARY_TIMESTAMPS),
                value - timedelta(microseconds=1),
                value - timedelta(days=2),
            ]
        case list():
            choices = [
                [],
                value * 2,
                value[::-1],
                [_pick_edge_case(rng, element) for element in value] + value,
            ]
        case dict():
            choices = [value | {name: None} for name in value]
        case _:
            choices = []
    return rng.choice([None, *choices])


def _fuzz_document(rng: random.Random, text: str, restructure: bool) -> str:
    try:
        return json.dumps(
            _fuzz_json(rng, json.loads(text)), indent=rng.choice([None, 1])
        )
    except json.JSONDecodeError:
        pass
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return text
    for parent in list(root.iter()):
        for child in list(parent):
            _fuzz_xml_child(rng, parent, child, restructure)
    if rng.random() < 0.3:
        ElementTree.indent(root)
    return ElementTree.tostring(root, encoding="unicode")


def _fuzz_json(rng: random.Random, value):
    if isinstance(value, dict):
        return {
            name: _fuzz_json(rng, field)
            for name, field in value.items()
            if rng.random() > 0.02
        }
    if isinstance(value, list):
        invalid = (
            [rng.choice(["x", 7, None, []])]
            if rng.random() < 0.1 and len(value) > 1
            else []
        )
        return [
            _fuzz_json(rng, element)
            for element in value[:1] + invalid + value[1:] + value[: rng.randrange(2)]
        ]
    return rng.choice([None, "", "n/a", f" {value}"]) if rng.random() < 0.04 else value


def _fuzz_xml_child(
    rng: random.Random,
    parent: ElementTree.Element,
    child: ElementTree.Element,
    restructure: bool,
) -> None:
    match rng.randrange(80):
        case 0:
            parent.remove(child)
        case 1:
            child.clear()
        case 2 | 3 if child.text and len(child) == 0:
            child.text = rng.choice(["n/a", "0", f" {child.text} ", 'é <&> "x"'])
        case 4 if restructure:
            parent.remove(child)
            ElementTree.SubElement(parent, "Elsewhere").append(child)
        case 5 if len(child):
            child.insert(0, ElementTree.Comment(" <note> "))
        case 6 if restructure:
            child.set("note", "x")
