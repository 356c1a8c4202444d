"""Jobs that incrementally aggregate the API call log into usage totals."""

from pyspark.sql import DataFrame

from shelfmargin.operators.usage import (
    MARKETPLACE_CALLS,
    merge_usage_counts,
    bucket_totals,
    filter_timestamped_calls,
    usage_by_call_type,
)
from shelfmargin.sources.warehouse import Warehouse


def log_search_usage(warehouse: Warehouse) -> None:
    """Add new search calls to the five-minute totals in ``usage``."""
    new_calls = register_new_calls(
        warehouse, filter_timestamped_calls(warehouse.read("api_calls"), "search")
    )
    warehouse.update(
        "usage", lambda existing: merge_usage_counts(existing, bucket_totals(new_calls))
    )


def log_marketplace_usage(warehouse: Warehouse) -> None:
    """Add new marketplace calls to the totals per minute and call type in ``usage_by_type``."""
    new_calls = register_new_calls(
        warehouse,
        filter_timestamped_calls(warehouse.read("api_calls"), *MARKETPLACE_CALLS),
    )
    warehouse.update(
        "usage_by_type",
        lambda existing: merge_usage_counts(existing, usage_by_call_type(new_calls)),
    )


def register_new_calls(
    warehouse: Warehouse, calls: DataFrame, log_table: str = "counted_calls"
) -> DataFrame:
    """Record and return the calls not counted by an earlier load. Their ids are committed with the new totals."""
    new_calls = warehouse.keep(warehouse.unseen(log_table, calls))
    warehouse.append(log_table, new_calls)
    return new_calls
