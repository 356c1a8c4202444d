"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

MAX_BROADCAST_ROWS = 10_000
MAX_SOUGHT_KEYS = 5000
# Limits both the number of salted keys and the number of tasks each key is spread across.
MAX_SALTS = 1000
# Maximum rows per key that a window may process in a single task.
MAX_ROWS_PER_KEY = 100_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may be skewed by hot or null keys to a lookup table with one or a few rows per key.

    Uses adaptive query execution (AQE) to split skewed partitions at no extra cost if the session supports it.
    Otherwise, detects hot keys with one extra scan and salts them.
    """
    left_key, right_key = (
        _hash_join_keys(on)
        if _can_split_skewed_partitions(df.sparkSession)
        else _salted_join_keys(df, on)
    )
    left = df.withColumn("_route", left_key)
    return left.join(
        lookup_df.withColumn("_route", right_key), [on, "_route"], how
    ).drop("_route")


def small_table_lookup(
    lookup_df: DataFrame, on: str, max_rows: int = MAX_BROADCAST_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable left ``lookup`` on a narrow table, which is broadcast if it has at most ``max_rows`` rows."""
    if lookup_df.offset(max_rows).isEmpty():
        return lambda df: df.join(broadcast(lookup_df), on, "left")
    return lambda df: lookup(df, lookup_df, on)


def select_by_keys(df: DataFrame, keys: DataFrame | None, on: str) -> DataFrame:
    """Return rows whose ``on`` value is in ``keys``, or all rows if ``keys`` is None."""
    return (
        df if keys is None else lookup(df, keys.select(on).distinct(), on, "left_semi")
    )


def select_by_keys_with_pushdown(
    stored: DataFrame, keys: DataFrame, on: str
) -> DataFrame:
    """Like ``select_by_keys``, but use predicate pushdown so that the scan can skip files.

    The smallest keys are pushed down as an IN list and the rest as a range. If keys increase over time, the data
    scanned for a batch of new keys plus a few old ones does not grow with the table's history.
    """
    smallest_keys = [
        key
        for (key,) in keys.select(on)
        .dropna()
        .distinct()
        .sort(on)
        .take(MAX_SOUGHT_KEYS + 1)
    ]
    if len(smallest_keys) <= MAX_SOUGHT_KEYS:
        return stored.filter(col(on).isin(smallest_keys))
    range_predicate = key_range_predicate(keys.filter(col(on) >= smallest_keys[-1]), on)
    return select_by_keys(
        stored.filter(col(on).isin(smallest_keys) | range_predicate), keys, on
    )


def key_range_predicate(keys: DataFrame, on: str) -> Column:
    """Build a pushdown predicate that checks whether ``on`` is between the minimum and maximum key."""
    return col(on).between(*map(lit, keys.agg(F.min(on), F.max(on)).first()))


def exclude_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return rows whose ``on`` value is null or not in ``keys``."""
    return lookup(df, keys.select(on).distinct(), on, "left_anti")


def flag_keys(df: DataFrame, keys: DataFrame, on: str, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's ``on`` value is in ``keys``."""
    key_flags = keys.select(on).distinct().withColumn(output_col, lit(True))
    return lookup(df, key_flags, on).select(
        *df.columns, col(output_col).isNotNull().alias(output_col)
    )


def find_hot_keys(df: DataFrame, on: str) -> list:
    """Collect keys with more than ``MAX_ROWS_PER_KEY`` rows. There are at most row count / threshold such keys."""
    counts = df.filter(isnotnull(on)).groupBy(on).count()
    return [key for key, _ in counts.filter(col("count") > MAX_ROWS_PER_KEY).collect()]


def _hash_join_keys(on: str) -> tuple[Column, Column]:
    """Build a secondary join key that forces a separate shuffle for the join.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. Neither holds next to an aggregation on the same key. The key is cast to a string
    before hashing, so that integers of different widths still match.
    """
    key_hash = expr(f"xxhash64(cast(`{on}` AS string))")
    return key_hash, key_hash


def _salted_join_keys(df: DataFrame, on: str) -> tuple[Column, Column]:
    """Build expressions that salt hot and null keys, and replicate the lookup rows of hot keys across all salts.

    The salt comes from the partition ID rather than a random number, so task retries are deterministic.
    """
    num_salts = min(_shuffle_partitions(df.sparkSession), MAX_SALTS)
    (hot_keys,) = (
        df.filter(isnotnull(on)).freqItems([on], support=1 / num_salts).first()
    )
    is_hot = col(on).isin(hot_keys)
    salt = when(is_hot | isnull(on), spark_partition_id() % num_salts).otherwise(0)
    return salt, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))


def _can_split_skewed_partitions(spark: SparkSession) -> bool:
    """Check if AQE can handle skew. At high partition counts, Spark's default averaging of shuffle block sizes hides it."""
    get_conf = spark.conf.get
    enabled = all(
        get_conf(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in ("enabled", "skewJoin.enabled")
    )
    within_threshold = _shuffle_partitions(spark) <= int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    return enabled and (
        within_threshold
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
