"""Keyed tables in Spark's native bucketed layout, with one directory per bucket so each can be replaced independently.

Spark tracks bucketing only through catalog metadata, so writes and joins use a uniquely named external table that
owns no data and is dropped afterwards. The files themselves are plain Parquet and work with any reader.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS_CONFIG_KEY = "spark.shelfmargin.buckets"
# A bucket starts as one input split and may grow to this many before the table's bucket count is increased.
MAX_SPLITS = 2


@dataclass(frozen=True)
class BucketSpec:
    """A layout that assigns rows to ``count`` buckets by the hash of their ``key`` column."""

    key: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by key into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def holding(self, *key_dfs: DataFrame) -> frozenset[int]:
        """Return the bucket IDs of the non-null keys, hashed after coercion to their widest type."""
        all_keys = reduce(
            DataFrame.union, (df.select(self.key) for df in key_dfs)
        ).dropna()
        return frozenset(
            bucket_id
            for (bucket_id,) in all_keys.select(self._number()).distinct().collect()
        )

    def write(self, df: DataFrame, location: str) -> None:
        """Write ``df`` to a new directory, sorted by key. It must already be partitioned by bucket."""
        writer = df.withColumn(BUCKET_COLUMN, self._number()).write.partitionBy(
            BUCKET_COLUMN
        )
        with catalog_entry(df.sparkSession) as table:
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table, "parquet", path=location
            )

    def scan(
        self,
        spark: SparkSession,
        table: str,
        columns: str,
        root: str,
        bucket_paths: Mapping[int, str],
    ) -> DataFrame:
        """Read the bucket directories under ``root`` as a new bucketed ``table``, so joins avoid shuffling them."""
        spark.sql(
            f"CREATE TABLE {table} ({columns}, {BUCKET_COLUMN} int) USING parquet PARTITIONED BY ({BUCKET_COLUMN}) "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(root)}"
        )
        if bucket_paths:
            partition_clauses = (
                f"PARTITION ({BUCKET_COLUMN} = {bucket_id}) LOCATION {_quote_sql_string(f'{root}/{path}')}"
                for bucket_id, path in bucket_paths.items()
            )
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")
        return spark.table(table).drop(BUCKET_COLUMN)

    def are_outgrown(self, spark: SparkSession, bucket_bytes: int) -> bool:
        """Return whether ``bucket_bytes`` exceeds the size limit and the session allows doubling the bucket count."""
        if spark.conf.get(
            NUM_BUCKETS_CONFIG_KEY, None
        ) or 2 * self.count > _get_max_buckets(spark):
            return False
        return (
            bucket_bytes
            > MAX_SPLITS
            * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )

    def _number(self) -> Column:
        return pmod(F.hash(self.key), lit(self.count))


def choose_bucket_count(previous_version: DataFrame) -> int:
    """Choose the bucket count for a full table rewrite, given a scan of the previous version.

    Unless set in the session config, this is the greater of the default parallelism and the scan's partition count,
    capped at Spark's bucket limit.
    """
    spark = previous_version.sparkSession
    if configured_count := spark.conf.get(NUM_BUCKETS_CONFIG_KEY, None):
        return int(configured_count)
    target_count = max(
        spark.sparkContext.defaultParallelism, previous_version.rdd.getNumPartitions()
    )
    return min(target_count, _get_max_buckets(spark))


def bucket_of(folder: str) -> int:
    return int(folder.rpartition(f"{BUCKET_COLUMN}=")[2])


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit."""
    table = f"shelfmargin_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
