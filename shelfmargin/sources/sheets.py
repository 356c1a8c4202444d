"""Schemas, cell parsing and all-or-nothing validation for uploaded worksheets."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, when

from shelfmargin.functions.values import (
    calendar_date,
    flag,
    money,
    non_empty,
    whole_number,
)
from shelfmargin.operators.joins import flag_keys
from shelfmargin.schemas import HANDLING_FLAGS

_CELL_PARSERS = {
    "string": non_empty,
    "bigint": whole_number,
    "int": partial(whole_number, data_type="int"),
    "money": money,
    "boolean": flag,
    "date": calendar_date,
}


@dataclass(frozen=True)
class Sheet:
    """A worksheet's name and its ordered column names and types. The first column is the key."""

    name: str
    columns: Mapping[str, str]
    key_required: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def values(self) -> list[str]:
        return list(self.columns)[1:]


PURCHASED = Sheet(
    "purchased",
    dict(
        purchase_id="string",
        sku="string",
        asin="string",
        wm_id="bigint",
        bought="bigint",
        notes="string",
    ),
    key_required=True,
)
RECEIPTS = Sheet(
    "receipts",
    dict(
        purchase_id="string",
        received="bigint",
        cancelled="bigint",
        lost="bigint",
        notes="string",
    ),
)
PACKING = Sheet(
    "packing",
    dict(
        purchase_id="string",
        labeled="bigint",
        packing="bigint",
        lost="bigint",
        pack_date="date",
        notes="string",
        sku="string",
        non_joliet="boolean",
    ),
)
FLAGS = Sheet("flags", dict(sku="string", **dict.fromkeys(HANDLING_FLAGS, "boolean")))
DRAFTS = Sheet(
    "drafts",
    dict(
        asin="string",
        wm_id="bigint",
        sku="string",
        name="string",
        upc="string",
        az_brand="string",
        notes="string",
    ),
)
EXPIRY = Sheet("expiry", dict(purchase_id="string", lots="string"))
REVIEW_NOTES = Sheet("manual", dict(asin="string", notes="string"), key_required=True)
BRANDS = Sheet("brands", dict(brand="string", checked_date="date"), key_required=True)
DEPARTMENT_SIZES = Sheet(
    "departments", dict(dept_name="string", num_products="bigint"), key_required=True
)
CRAWL_CHOICES = Sheet(
    "taxonomy", dict(full_id="string", include="int"), key_required=True
)
RENAMES = Sheet("renames", dict(old_asin="string", new_asin="string"))
PICKED_ITEMS = Sheet("add_items", dict(wm_id="bigint"))


def read_sheet(sheet_rows: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse the sheet's rows into its declared, typed columns. Blank or unparseable cells become null.

    ``num_filled`` counts the non-blank declared cells. ``bad_cell`` is true if any of them fails to
    parse or a required key is blank.
    """
    parsed_cols = {
        name: _CELL_PARSERS[dtype](get("cells", i))
        for i, (name, dtype) in enumerate(sheet.columns.items())
    }
    non_blank_cells = F.filter(
        F.slice("cells", 1, len(parsed_cols)), lambda cell: cell != ""
    )
    num_parsed = sum(col(name).isNotNull().cast("int") for name in parsed_cols)
    has_invalid_cell = col("num_filled") > num_parsed
    if sheet.key_required:
        has_invalid_cell |= col(sheet.key).isNull()
    return (
        sheet_rows.filter(col("sheet") == sheet.name)
        .withColumns({**parsed_cols, "num_filled": array_size(non_blank_cells)})
        .withColumn("bad_cell", has_invalid_cell)
    )


def read_sheet_keys(sheet_rows: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the sheet's non-null parsed keys across all uploads, including duplicates."""
    return read_sheet(sheet_rows, sheet).select(sheet.key).dropna()


def screen_uploads(rows: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to the output of ``read_sheet``. One invalid cell rejects its entire upload."""
    flagged_df = flag_keys(rows, rows.filter("bad_cell"), "upload_id", "_rejected")
    return flagged_df.withColumn("reason", when(col("_rejected"), "bad_cell")).drop(
        "_rejected"
    )
