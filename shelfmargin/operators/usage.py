"""Track retailer and marketplace API usage against their quotas."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, when

from shelfmargin.functions.times import (
    epoch_seconds,
    floor_to_minutes,
    timestamp_literal,
)

BUCKET_MINUTES = 5
BUDGET_WINDOW = timedelta(hours=24)
DAILY_CALL_LIMIT = 4750
MARKETPLACE_CALLS = ("match", "buy_box", "offers", "fees", "supply")


def filter_timestamped_calls(calls: DataFrame, *types: str) -> DataFrame:
    """Return log entries of the given call types that have a timestamp. Duplicates are not removed."""
    return calls.filter(col("call_type").isin(*types) & col("ts").isNotNull()).fillna(
        {"num_queries": 0}
    )


def bucket_totals(calls: DataFrame) -> DataFrame:
    """Sum ``num_queries`` per five-minute bucket of ``ts``."""
    bucket = floor_to_minutes(col("ts"), BUCKET_MINUTES).alias("bucket")
    return calls.groupBy(bucket).agg(F.sum("num_queries").alias("num_queries"))


def search_usage(calls: DataFrame) -> DataFrame:
    """Deduplicate the search calls in a call log and return their five-minute totals."""
    return bucket_totals(filter_timestamped_calls(calls, "search").distinct())


def merge_usage_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum stored and incoming call counts per ``bucket``. A count missing from both stays null."""
    counts = [F.sum(name).alias(name) for name in stored.columns if name != "bucket"]
    return stored.unionByName(incoming).groupBy("bucket").agg(*counts)


def usage_by_call_type(
    calls: DataFrame, types: Sequence[str] = MARKETPLACE_CALLS
) -> DataFrame:
    """Pivot calls per minute into one ``<type>_calls`` column per type, null for minutes without that type."""
    counts = (
        F.sum(when(col("call_type") == name, col("num_queries"))).alias(f"{name}_calls")
        for name in types
    )
    return (
        filter_timestamped_calls(calls, *types)
        .distinct()
        .groupBy(floor_to_minutes(col("ts"), 1).alias("bucket"))
        .agg(*counts)
    )


def calls_used(
    usage: DataFrame, as_of: datetime, window: timedelta = BUDGET_WINDOW
) -> Column:
    """Return the total calls in buckets later than ``as_of - window``, as a scalar subquery."""
    recent = usage.filter(col("bucket") > timestamp_literal(as_of - window))
    return coalesce(recent.select(F.sum("num_queries")).scalar(), lit(0))


def trailing_usage(
    usage: DataFrame, window: timedelta = BUDGET_WINDOW, limit: int = DAILY_CALL_LIMIT
) -> DataFrame:
    """Return the rolling call total for the window ending at each bucket, and whether it reaches the limit.

    Buckets are partitioned into periods of the window's length. Each bucket is also replicated into the next
    period, so every partition can be summed independently.
    """
    window_seconds = int(window.total_seconds())
    second = col("second")
    period = floor(second / window_seconds)
    window_spec = (
        Window.partitionBy("period")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        usage.withColumn("second", epoch_seconds(col("bucket")))
        .withColumn("period", explode(array(period, period + 1)))
        .withColumn("trailing_calls", F.sum("num_queries").over(window_spec))
        .filter(col("period") == period)
        .select(
            "bucket",
            "trailing_calls",
            (col("trailing_calls") >= limit).alias("over_budget"),
        )
    )
