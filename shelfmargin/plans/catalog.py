"""Jobs that maintain the retailer's catalog and its taxonomy."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmargin.operators import barcodes, catalog, crawls, taxonomy
from shelfmargin.operators.joins import select_by_keys_with_pushdown, select_by_keys
from shelfmargin.operators.merge import apply_updates
from shelfmargin.operators.usage import merge_usage_counts
from shelfmargin.plans.intake import ingest_responses, ingest_response_statuses
from shelfmargin.sources.retailer import extract_lookup_items, extract_search_items
from shelfmargin.sources.warehouse import Warehouse


def load_search_pages(warehouse: Warehouse, decoded: DataFrame | None = None) -> None:
    """Upsert items from category and keyword search pages into the catalog, and flag duplicate barcodes."""
    load_items(
        warehouse,
        ingest_searched_items(
            warehouse, decoded or ingest_responses(warehouse, "search")
        ),
    )


def load_lookups(
    warehouse: Warehouse,
    decoded: DataFrame | None = None,
    item_ids: DataFrame | None = None,
) -> None:
    """Upsert items fetched by ID, optionally limited to ``item_ids``, without normalizing their barcodes."""
    load_items(
        warehouse,
        extract_lookup_items(decoded or ingest_responses(warehouse, "lookup")),
        item_ids,
    )


def ingest_searched_items(warehouse: Warehouse, decoded: DataFrame) -> DataFrame:
    """Return search page items with padded barcodes, quarantining those without an ID or a valid barcode."""
    items = catalog.clean_upcs(extract_search_items(decoded))
    is_rejected = col("reject_reason").isNotNull()
    warehouse.log(
        "rejected_items",
        items.filter(is_rejected).withColumnRenamed("reject_reason", "reason"),
    )
    return items.filter(~is_rejected)


def load_items(
    warehouse: Warehouse, items: DataFrame, item_ids: DataFrame | None = None
) -> None:
    merge_items(
        warehouse,
        catalog.upsert_items,
        select_by_keys(catalog.get_latest_observations(items), item_ids, "wm_id"),
    )


def merge_items(
    warehouse: Warehouse,
    apply: Callable[[DataFrame, DataFrame], DataFrame],
    changes: DataFrame,
) -> None:
    """Merge changes into the catalog like ``Warehouse.merge``, keeping ``dup`` and ``barcode_holders`` consistent.

    Only barcodes that gain or lose items are recounted. Other items with those barcodes are updated only if they were,
    or become, the only item with that barcode.
    """
    changes = warehouse.keep(changes)
    if not warehouse.is_bucketed("barcode_holders"):
        store_catalogue(warehouse, apply(warehouse.read("retail_items"), changes))
        return
    item_buckets = warehouse.holding("retail_items", changes)
    upc_changes = warehouse.keep(
        barcodes.find_barcode_changes(
            item_buckets.rows, lambda items: apply(items, changes)
        )
    )
    upc_buckets = warehouse.holding(
        "barcode_holders", upc_changes.selectExpr("explode(array(old_upc, upc)) AS upc")
    )
    counts = warehouse.keep(
        barcodes.apply_barcode_deltas(
            upc_buckets.rows,
            upc_buckets.arrange(barcodes.compute_barcode_deltas(upc_changes)),
        )
    )
    warehouse.rewrite(upc_buckets, barcodes.store_counts, counts)

    def apply_flags_and_changes(
        items: DataFrame, flags: DataFrame, flagged_changes: DataFrame
    ) -> DataFrame:
        return apply(apply_updates(items, flags, "wm_id", ["dup"]), flagged_changes)

    affected_buckets = (
        warehouse.holding("retail_items", changes, barcodes.find_affected_items(counts))
        if upc_buckets.numbers
        else item_buckets
    )
    new_flags = barcodes.recompute_duplicate_flags(upc_changes, counts)
    # Join the flags to the changes first to avoid another shuffle after the full join that inserts new items.
    warehouse.rewrite(
        affected_buckets,
        apply_flags_and_changes,
        new_flags,
        changes.join(new_flags, "wm_id", "left"),
    )


def store_catalogue(warehouse: Warehouse, items: DataFrame) -> None:
    """Overwrite the catalog, recomputing all barcode counts and duplicate flags."""
    warehouse.replace("retail_items", catalog.flag_duplicate_upcs(items))
    warehouse.replace("barcode_holders", barcodes.count_items_per_barcode(items))


def purge_bad_upcs(warehouse: Warehouse) -> None:
    """Delete catalog items with a non-numeric barcode."""
    warehouse.update("retail_items", catalog.purge_bad_upcs)


def flag_duplicate_upcs(warehouse: Warehouse) -> None:
    """Flag every catalog item with a duplicate barcode."""
    store_catalogue(warehouse, warehouse.read("retail_items"))


def sync_taxonomy(warehouse: Warehouse, decoded: DataFrame | None = None) -> None:
    """Merge category tree snapshots into ``taxonomy`` and ``taxonomy_static``, which retains first-seen names."""
    decoded = decoded or ingest_responses(warehouse, "taxonomy")
    store_taxonomy(
        warehouse, taxonomy.sync_taxonomy(warehouse.read("taxonomy"), decoded), decoded
    )


def store_taxonomy(warehouse: Warehouse, synced: DataFrame, decoded: DataFrame) -> None:
    previous = warehouse.read("taxonomy")
    warehouse.replace("taxonomy", synced)
    warehouse.update(
        "taxonomy_static",
        lambda mirror: taxonomy.mirror_taxonomy(mirror, previous, synced, decoded),
    )


def record_crawls(warehouse: Warehouse, decoded: DataFrame | None = None) -> None:
    """Write each category's latest crawl outcome to the taxonomy, and all crawls' billable calls to ``crawl_usage``."""
    _, outcomes = log_crawl_attempts(
        warehouse, decoded or ingest_response_statuses(warehouse, "search")
    )
    warehouse.update(
        "taxonomy", lambda existing: crawls.record_crawl_status(existing, outcomes)
    )


def log_crawl_attempts(
    warehouse: Warehouse, decoded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Log new attempts and update API usage. Return the affected crawls' previous attempts and current outcomes.

    A crawl can span several loads, so its outcome is recomputed from both its previous and new attempts.
    """
    attempts = crawls.crawl_attempts(decoded).distinct()
    previous = read_earlier_attempts(warehouse, attempts).drop("day")
    if not warehouse.is_new("crawl_attempts"):
        previous = warehouse.keep(previous)
    new_attempts = attempts.join(previous, "response_id", "left_anti")
    warehouse.append("crawl_attempts", new_attempts)
    warehouse.append(
        "crawl_days", _crawl_days(new_attempts).subtract(_crawl_days(previous))
    )

    outcomes = crawls.crawl_outcomes(previous.unionByName(new_attempts))
    reversals = crawls.billed_calls(crawls.crawl_outcomes(previous)).withColumn(
        "num_queries", -col("num_queries")
    )
    usage = merge_usage_counts(
        warehouse.read("crawl_usage"),
        crawls.billed_calls(outcomes).unionByName(reversals),
    )
    warehouse.replace("crawl_usage", usage.filter(col("num_queries") != 0))
    return previous, outcomes


def read_earlier_attempts(warehouse: Warehouse, attempts: DataFrame) -> DataFrame:
    """Read the logged attempts of the same crawls, using ``crawl_days`` to prune the log's day partitions."""
    if warehouse.is_new("crawl_attempts"):
        return warehouse.read("crawl_attempts")
    crawl_days = warehouse.keep(
        select_by_keys_with_pushdown(warehouse.read("crawl_days"), attempts, "crawl_id")
    )
    return select_by_keys_with_pushdown(
        warehouse.read_days("crawl_attempts", crawl_days.select("day")),
        crawl_days,
        "crawl_id",
    )


def _crawl_days(attempts: DataFrame) -> DataFrame:
    return attempts.select("crawl_id", col("fetched").cast("date").alias("day"))
