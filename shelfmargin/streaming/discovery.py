"""Continuous discovery: runs a pass every hour on the hour, whether or not new files have arrived."""

import time
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp

from shelfmargin.operators.progress import HOUR
from shelfmargin.plans.discovery import KINDS
from shelfmargin.plans.hourly import floor_to_hour, run_pass, stage_responses
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming.landing import Feed


def continuous_discovery(feed: Feed, hours: Iterable[datetime] | None = None) -> None:
    """Run a discovery pass every hour on the hour, or for each of the given ``hours``.

    The API client consumes the worklists that a pass produces, and its responses are ingested by the next
    pass. Missed hours are caught up in a single pass.
    """
    for hour in _clock(feed.spark) if hours is None else hours:
        discovery_pass(feed, hour)


def discovery_pass(feed: Feed, as_of: datetime) -> None:
    """Ingest the landed files and run the pass for ``as_of``, rounded down to the hour.

    This is one iteration of ``continuous_discovery``, for use by a scheduler. An interrupted pass resumes after its
    last committed step, and a completed pass is not rerun.
    """

    def ingest_landed_files(warehouse: Warehouse) -> None:
        def apply_batch(responses: DataFrame, batch_id: int) -> None:
            warehouse.run_once(
                "hourly/batch",
                str(batch_id),
                lambda _: stage_responses(warehouse, responses),
            )

        replace(feed, every=None).start(
            "discovery", feed.responses(*KINDS), apply_batch
        ).awaitTermination()

    hour = floor_to_hour(as_of)
    with feed.warehouse() as warehouse:
        # A resumed pass skips ingestion, because its committed steps would not see the new data.
        warehouse.run_once("hourly/intake", hour.isoformat(), ingest_landed_files)
        run_pass(warehouse, hour)


def _clock(spark: SparkSession) -> Iterator[datetime]:
    """Yield the current hour immediately, then each new hour as it starts, in the session time zone."""

    def now() -> datetime:
        return spark.range(1).select(localtimestamp()).first()[0]

    while True:
        yield (hour := floor_to_hour(now()))
        time.sleep(max((hour + HOUR - now()).total_seconds(), 0))
