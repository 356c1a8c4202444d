"""Streaming aggregations: usage totals from ``api_calls`` and latest timestamps from ``stamp_events``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfmargin.functions.times import floor_to_minutes
from shelfmargin.operators.merge import upsert
from shelfmargin.operators.stamps import valid_events
from shelfmargin.operators.usage import (
    BUCKET_MINUTES,
    merge_usage_counts,
    filter_timestamped_calls,
)
from shelfmargin.operators.worklists import awaits_fee_quote
from shelfmargin.plans.usage import register_new_calls
from shelfmargin.schemas import STAGES
from shelfmargin.streaming.landing import Feed


def stream_usage(feed: Feed) -> StreamingQuery:
    """Maintain five-minute totals of search calls in ``live_usage``, counting each call once however late it arrives.

    Processed call ids are partitioned by day and committed with the totals, so the stream is stateless and
    replaying a batch has no effect.
    """

    def apply_batch(calls: DataFrame, batch_id: int) -> None:
        with feed.warehouse() as warehouse:
            bucket = floor_to_minutes(col("ts"), BUCKET_MINUTES).alias("bucket")
            new_calls = register_new_calls(warehouse, calls, "streamed_calls")
            increments = new_calls.select(
                bucket, "num_queries", lit(1).alias("entries")
            )
            warehouse.update(
                "live_usage",
                lambda stored_df: merge_usage_counts(stored_df, increments),
            )

    return feed.start(
        "usage", filter_timestamped_calls(feed.read("api_calls"), "search"), apply_batch
    )


def stream_fee_readiness(feed: Feed) -> StreamingQuery:
    """Maintain ``fee_readiness``: each listing's latest timestamp per stage and whether it is ``ready`` for a fee quote.

    Each batch upserts the full state of the affected listings into their buckets, so it is idempotent.
    """

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        with feed.warehouse() as warehouse:
            upsert_state = partial(upsert, key="asin", columns=[*STAGES, "ready"])
            warehouse.merge("fee_readiness", upsert_state, warehouse.keep(updates))

    latest_timestamps = (
        F.max(when(col("stage") == stage, col("ts"))).alias(stage) for stage in STAGES
    )
    state = (
        valid_events(feed.read("stamp_events")).groupBy("asin").agg(*latest_timestamps)
    )
    return feed.start(
        "fee_readiness", state.withColumn("ready", awaits_fee_quote()), apply_batch
    )
