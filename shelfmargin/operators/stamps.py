"""Track each listing's last refresh timestamp per stage."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    max_by,
    when,
    xxhash64,
)

from shelfmargin.functions.times import floor_to_second
from shelfmargin.functions.values import is_true
from shelfmargin.operators.joins import lookup
from shelfmargin.operators.merge import incoming, upsert
from shelfmargin.schemas import STAGES

# An HLL sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def record_stamps(
    stamps: DataFrame, times: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Upsert ``times``, which has one row per ``asin`` and one column per stage to update.

    An incoming timestamp overwrites the stored one even if it is older, unless ``keep_newer`` is set. Nulls leave
    the stored value unchanged.
    """
    stages = [name for name in times.columns if name != "asin"]
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages: {sorted(unknown)}")
    merge_fn = greatest if keep_newer else coalesce
    return upsert(
        stamps,
        times,
        "asin",
        computed={stage: merge_fn(incoming(stage), stage) for stage in stages},
    )


def combine_timestamps(*times: DataFrame) -> DataFrame:
    """Combine updates into the latest timestamp per ASIN and stage, so the stamps table is shuffled only once."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), times)
    return combined.groupBy("asin").agg(
        *(F.max(name).alias(name) for name in combined.columns if name != "asin")
    )


def event_reject_reason() -> Column:
    """Return the rejection reason for a refresh event, or null if it is valid."""
    return (
        when(col("asin").isNull(), "no_asin")
        .when(col("ts").isNull(), "no_time")
        .when(~is_true(col("stage").isin(*STAGES)), "unknown_stage")
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Keep events with no ``event_reject_reason``, using a predicate that is pushed down to the Parquet scan."""
    return events.filter(
        col("asin").isNotNull() & col("ts").isNotNull() & col("stage").isin(*STAGES)
    )


def event_times(events: DataFrame) -> DataFrame:
    """Return the timestamp of the last valid event to arrive per ASIN and stage, truncated to seconds."""
    event_ids = {
        stage: when(col("stage") == stage, col("event_id")) for stage in STAGES
    }
    times = (
        floor_to_second(max_by("ts", event_id)).alias(stage)
        for stage, event_id in event_ids.items()
    )
    return valid_events(events).groupBy("asin").agg(*times)


def source_times(listings: DataFrame, items: DataFrame) -> DataFrame:
    """Return each listing's ``wm_data`` timestamp: its retailer item's last fetch time, truncated to seconds."""
    fetched = items.filter(isnotnull("fetched")).select(
        "wm_id", floor_to_second(col("fetched")).alias("wm_data")
    )
    return lookup(listings.select("asin", "wm_id"), fetched, "wm_id", "inner").drop(
        "wm_id"
    )


def find_newer_timestamps(times: DataFrame, stamps: DataFrame, stage: str) -> DataFrame:
    """Drop rows of ``times`` whose listing already has an equal or later stored timestamp for ``stage``."""
    joined = times.join(
        stamps.select("asin", col(stage).alias("_stamp")), "asin", "left"
    )
    return joined.filter(~is_true(col("_stamp") >= col(stage))).drop("_stamp")


def refresh_coverage(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct listing count per day and stage."""
    day = col("ts").cast("date").alias("day")
    asin_hash = xxhash64("asin").alias("listing")
    deduplicated = (
        valid_events(events).select("event_id", day, "stage", asin_hash).distinct()
    )
    return deduplicated.groupBy("day", "stage").agg(
        count("*").alias("num_events"),
        hll_sketch_estimate(hll_sketch_agg("listing", _SKETCH_BITS)).alias(
            "approx_listings"
        ),
    )
