"""Jobs that maintain SKUs and rename ASINs across all tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfmargin.operators import inventory, renames
from shelfmargin.operators.quotes import apply_supply, latest_supply
from shelfmargin.plans.intake import ingest_responses, ingest_uploads
from shelfmargin.schemas import TABLES
from shelfmargin.sources.sheets import RENAMES
from shelfmargin.sources.warehouse import Warehouse

# Candidates are excluded because their key is derived from the ASIN under which they were found.
TABLES_WITH_ASINS = ("purchases", "listings", "listing_stamps", "review_notes", "skus")


def update_skus(warehouse: Warehouse) -> None:
    """Register newly purchased SKUs and recompute all balances from the ledger."""
    store_skus(
        warehouse,
        inventory.register_skus(warehouse.read("skus"), warehouse.read("purchases")),
    )


def store_skus(warehouse: Warehouse, skus: DataFrame) -> None:
    """Recompute ``sku_totals`` from the full ledger and overwrite the SKUs with the resulting balances."""
    totals = inventory.unit_totals(warehouse.read("purchases"))
    warehouse.replace("skus", inventory.apply_totals(skus, totals))
    warehouse.replace("sku_totals", totals)


def merge_purchases(
    warehouse: Warehouse,
    apply: Callable[[DataFrame, DataFrame], DataFrame],
    changes: DataFrame,
    inserts: bool = False,
) -> None:
    """Merge changes into the ledger like ``Warehouse.merge``, producing the same SKUs as ``update_skus``.

    Totals are updated incrementally from the deltas of the changed purchases, so no other purchases of those SKUs are
    read. If balances have never been stored, they are computed only when ``inserts`` is true.
    """
    if not warehouse.is_bucketed("sku_totals"):
        warehouse.merge("purchases", apply, changes)
        if inserts or not warehouse.is_new("sku_totals"):
            update_skus(warehouse)
        return
    purchase_buckets = warehouse.holding("purchases", changes)
    before = purchase_buckets.rows.join(
        purchase_buckets.arrange(changes), "purchase_id", "left_semi"
    )
    after = warehouse.keep(apply(before, purchase_buckets.arrange(changes)))
    warehouse.rewrite(purchase_buckets, apply, changes)

    deltas = warehouse.keep(inventory.compute_unit_deltas(before, after))
    totals_buckets = warehouse.holding("sku_totals", deltas)
    warehouse.rewrite(totals_buckets, inventory.add_units, deltas)
    new_totals = inventory.add_units(
        totals_buckets.rows, totals_buckets.arrange(deltas)
    ).join(deltas, "sku", "left_semi")

    def update_balances(skus: DataFrame) -> DataFrame:
        return inventory.apply_totals(
            inventory.register_skus(skus, after) if inserts else skus, new_totals
        )

    warehouse.revise("skus", update_balances, deltas)


def refresh_supply(
    warehouse: Warehouse, decoded: DataFrame | None = None, active_only: bool = False
) -> None:
    """Update SKU labels and quantities from the marketplace's supply responses."""
    decoded = decoded or ingest_responses(warehouse, "supply")
    condition = inventory.is_active() if active_only else None
    warehouse.merge(
        "skus", partial(apply_supply, only_if=condition), latest_supply(decoded)
    )


def rekey_asins(warehouse: Warehouse) -> None:
    """Apply uploaded ASIN renames to every table in ``TABLES_WITH_ASINS``, logging each change in ``asin_changes``.

    A rename is skipped for tables that already contain the new ASIN, except for SKUs, which are always updated and
    annotated. Only the source and destination buckets of renamed rows are rewritten.
    """
    mapping = renames.rename_mapping(
        ingest_uploads(warehouse, RENAMES, renames.screen_renames)
    )
    asins = mapping.selectExpr("explode(array(old_asin, new_asin)) AS asin")
    for name in TABLES_WITH_ASINS:
        (key,), is_skus = TABLES[name].key, name == "skus"
        table = (
            warehouse.holding(name, asins).rows
            if key == "asin"
            else warehouse.read(name)
        )
        table_mapping = (
            mapping if is_skus else renames.exclude_collisions(mapping, table)
        )
        changes = renames.build_rename_audit(
            table, key, table_mapping, annotate=is_skus
        )
        warehouse.append("asin_changes", changes.withColumn("table_name", lit(name)))
        affected_keys = (
            asins if key == "asin" else changes.select(col("row_key").alias(key))
        )
        warehouse.revise(
            name,
            partial(renames.rekey_asin, mapping=table_mapping, annotate=is_skus),
            affected_keys,
        )
