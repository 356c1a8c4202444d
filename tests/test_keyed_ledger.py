"""The sheets of the generated tables, applied bucket by bucket with the session's usual settings."""

from concurrent.futures import ThreadPoolExecutor

from shelfmargin.plans import inventory, uploads
from shelfmargin.plans.intake import compact_table
from shelfmargin.sources.warehouse import Warehouse
from tests.tables import assert_same_rows, collect_records

JOBS = (
    uploads.import_purchases,
    uploads.apply_receipts,
    uploads.apply_packing,
    inventory.rekey_asins,
)
COMPARED_TABLES = ("purchases", "skus", "sku_totals", "listings", "asin_changes")


class WholeTables(Warehouse):
    """Passes every row through every change, and sums the ledger anew each time."""

    def is_bucketed(self, name: str) -> bool:
        return False


def test_keyed_changes_give_the_same_tables_as_rewriting_them_whole(
    spark, folder, tmp_path
):
    def final_tables(kind: type[Warehouse]) -> list[list[dict]]:
        with kind(spark, folder, str(tmp_path / kind.__name__)) as warehouse:
            for table in ("purchases", "listings"):
                compact_table(warehouse, table)
            for job in (inventory.update_skus, *JOBS):
                job(warehouse)
                warehouse.commit()
        return [collect_records(warehouse.read(table)) for table in COMPARED_TABLES]

    with ThreadPoolExecutor() as pool:
        for keyed, whole in zip(*pool.map(final_tables, (Warehouse, WholeTables))):
            assert keyed
            assert_same_rows(keyed, whole)
