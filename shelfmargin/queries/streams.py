"""Queries that run each stream over a full input table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.plans import hourly
from shelfmargin.queries._trial import trial_target
from shelfmargin.streaming import aggregates, merges
from shelfmargin.streaming.landing import backfill

NUM_BATCHES = 3


def stream_catalog(
    spark: SparkSession, folder: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream all search responses and return the catalogue with its duplicate-barcode flags."""
    warehouse = backfill(
        spark,
        folder,
        trial_target(spark),
        "responses",
        merges.stream_catalog,
        num_batches,
    )
    return warehouse.read("retail_items").drop("item_seen", "path_seen")


def stream_listing_profit(
    spark: SparkSession, folder: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream all quotes and return each listing's competing prices, fee and profit."""
    warehouse = backfill(
        spark,
        folder,
        trial_target(spark),
        "responses",
        merges.stream_listing_profit,
        num_batches,
    )
    listings = warehouse.read("listings")
    return listings.select(
        "asin",
        "comp_price",
        "lowest_fba",
        "lowest_merch",
        "my_price",
        "fees_est",
        "net",
    )


def stream_usage(
    spark: SparkSession, folder: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream the full API call log and return the five-minute totals of search calls."""
    warehouse = backfill(
        spark,
        folder,
        trial_target(spark),
        "api_calls",
        aggregates.stream_usage,
        num_batches,
    )
    return warehouse.read("live_usage")


def stream_fee_readiness(
    spark: SparkSession, folder: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Stream all refresh events and return whether each listing is ready for a fee quote."""
    warehouse = backfill(
        spark,
        folder,
        trial_target(spark),
        "stamp_events",
        aggregates.stream_fee_readiness,
        num_batches,
    )
    return warehouse.read("fee_readiness")


def continuous_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return answered, completed and newly due counts per work list for every hour the responses span."""
    return hourly.replay_discovery(spark, folder, trial_target(spark)).read(
        "discovery_passes"
    )
