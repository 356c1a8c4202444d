"""Jobs that export CSV sheets, run audits and copy tables. Each export returns the exported rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame

from shelfmargin.operators import audit, inventory, profit
from shelfmargin.operators.stock import audit_stock
from shelfmargin.operators.tables import validate_primary_key, sheet_view
from shelfmargin.schemas import TABLES
from shelfmargin.sources.reports import read_report_files, parse_report_lines
from shelfmargin.sources.sheets import BRANDS, read_sheet_keys
from shelfmargin.sources.warehouse import Warehouse


def restricted_brands(warehouse: Warehouse) -> DataFrame:
    """Return all stored and uploaded restricted brands, including rejected uploads as a precaution."""
    stored_brands = warehouse.read("restricted_brands").select("brand")
    return stored_brands.unionByName(
        read_sheet_keys(warehouse.read("sheet_rows"), BRANDS)
    )


def export_shortlist(
    warehouse: Warehouse,
    min_net: Decimal = profit.MIN_NET,
    max_salesrank: float = profit.MAX_SALESRANK,
) -> DataFrame:
    """Export unrestricted listings that meet the profit and sales rank thresholds, highest profit first."""
    shortlist = profit.shortlist(
        _appraised_listings(warehouse),
        restricted_brands(warehouse),
        min_net,
        max_salesrank,
    )
    return warehouse.export("shortlist", profit.rank_by_profit(shortlist))


def export_owned_products(warehouse: Warehouse) -> DataFrame:
    """Export the active SKUs with their balances, price, profit and demand."""
    owned_products = inventory.owned_products(
        _balanced_skus(warehouse), _appraised_listings(warehouse)
    )
    return warehouse.export("owned_products", owned_products)


def export_enroute_purchases(warehouse: Warehouse) -> DataFrame:
    """Export the purchases with units still in transit."""
    return warehouse.export(
        "enroute_purchases", inventory.enroute_purchases(warehouse.read("purchases"))
    )


def export_in_stock_purchases(warehouse: Warehouse) -> DataFrame:
    """Export the purchases with units waiting to be packed."""
    in_stock = inventory.in_stock_purchases(
        warehouse.read("purchases"), warehouse.read("skus")
    )
    return warehouse.export("in_stock_purchases", in_stock)


def export_retired_skus(warehouse: Warehouse) -> DataFrame:
    """Export the discontinued SKUs with no remaining inventory."""
    return warehouse.export(
        "retired_skus", inventory.retired_skus(_balanced_skus(warehouse))
    )


def audit_stock_reports(
    warehouse: Warehouse, report_files: str | None = None
) -> DataFrame:
    """Export discrepancies between marketplace stock reports and the stored SKUs, quantities and target prices.

    Reports are read from the tab-separated files at ``report_files`` if given, otherwise from the raw responses.
    """
    if report_files:
        lines = read_report_files(warehouse.spark, report_files)
    else:
        lines = parse_report_lines(warehouse.read("responses"))
    return warehouse.export(
        "stock_audit",
        audit_stock(lines, warehouse.read("skus"), warehouse.read("listings")),
    )


def audit_stored_tables(warehouse: Warehouse) -> None:
    """Run cross-table integrity checks and overwrite ``audit_findings`` with the violations."""
    warehouse.replace(
        "audit_findings",
        audit.find_integrity_violations(
            {name: warehouse.read(name) for name in audit.AUDITED_TABLES}
        ),
    )


def export_sheet(
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    where: Column | str | None = None,
) -> DataFrame:
    """Export selected rows and columns of any table as the sheet ``<table>_sheet``."""
    return warehouse.export(
        f"{table}_sheet", sheet_view(warehouse.read(table), columns, where)
    )


def copy_table(
    warehouse: Warehouse,
    table: str,
    copy: str,
    columns: Sequence[str] | None = None,
    key: str | None = None,
) -> None:
    """Copy the given columns, in order, to a new table after validating the primary key.

    Columns missing from the source table are ignored. ``columns`` and ``key`` default to those of the source table.
    """
    if copy == table or warehouse.has(copy):
        raise ValueError(f"Cannot copy {table!r} onto the existing table {copy!r}")
    source = warehouse.read(table)
    projected = source.select(
        *(name for name in columns or source.columns if name in source.columns)
    )
    validate_primary_key(projected, key or TABLES[table].key[0])
    warehouse.replace(copy, projected)


def _appraised_listings(warehouse: Warehouse) -> DataFrame:
    return profit.appraise(warehouse.read("listings"), warehouse.read("departments"))


def _balanced_skus(warehouse: Warehouse) -> DataFrame:
    return inventory.inventory_balances(
        warehouse.read("skus"), warehouse.read("purchases")
    )
