"""Read a landing folder as a stream, and backfill a stream from a stored log."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfmargin.schemas import INPUT_TABLES
from shelfmargin.session import STATE_STORE_CONFIG
from shelfmargin.sources.files import Folder
from shelfmargin.sources.scratch import ScratchTables
from shelfmargin.sources.tables import table_location
from shelfmargin.sources.warehouse import Warehouse, read_table


@dataclass(frozen=True)
class Feed:
    """Input location, table locations and trigger settings for a stream.

    Parquet files arrive in ``landing``; ``source`` and ``target`` are passed to the ``Warehouse``. ``every`` is
    the trigger interval, such as ``"1 minute"``; if unset, the stream stops after processing the available files.
    ``max_files`` limits the number of files per micro-batch.
    """

    spark: SparkSession
    landing: str
    source: str
    target: str
    every: str | None = None
    max_files: int | None = None

    def warehouse(self, **inputs: DataFrame) -> Warehouse:
        return Warehouse(self.spark, self.source, self.target, inputs)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_TABLES[name].columns)
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        ).parquet(self.landing)

    def responses(self, *kinds: str) -> DataFrame:
        """Stream responses of the given kinds. A filter in ``foreachBatch`` would not be pushed down to the scan."""
        return self.read("responses").filter(col("kind").isin(*kinds))

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start or resume the named stream, using the RocksDB state store unless the session configures another.

        Spark replays the last batch after a restart, so ``apply_batch`` must be idempotent.
        """
        for key, value in STATE_STORE_CONFIG.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/_streams/{name}")
            .foreachBatch(apply_batch)
            .trigger(**trigger)
            .start()
        )


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    name: str,
    stream_fn: Callable[[Feed], StreamingQuery],
    batches: int,
) -> Warehouse:
    """Run a new stream over the entire named input table in ``source``, in roughly ``batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is copied to a temporary landing folder in chunks,
    in arrival order, and the stream resumes from its checkpoint after each chunk.
    """
    log_df = read_table(spark, source, name)
    location = table_location(source, name)
    num_files = len(log_df.inputFiles())
    if num_files >= batches and Folder(spark, location).exists():
        feed = Feed(
            spark, location, source, target, max_files=math.ceil(num_files / batches)
        )
        stream_fn(feed).awaitTermination()
        return feed.warehouse()
    with ScratchTables(spark) as scratch:
        feed = Feed(spark, scratch.new_folder(), source, target)
        for chunk_df in _portions(log_df, col(INPUT_TABLES[name].key[0]), batches):
            chunk_df.write.mode("append").parquet(feed.landing)
            stream_fn(feed).awaitTermination()
    return feed.warehouse()


def _portions(df: DataFrame, order_col: Column, num_chunks: int) -> Iterator[DataFrame]:
    """Split ``df`` into chunks of similar size by ranges of ``order_col``."""
    bounds = df.select(
        percentile_approx(order_col, [i / num_chunks for i in range(1, num_chunks + 1)])
    ).first()[0]
    for upper_bound in sorted(set((bounds or [])[:-1])):
        yield df.filter(order_col <= upper_bound)
        df = df.filter(order_col > upper_bound)
    yield df
