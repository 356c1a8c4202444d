"""Helpers for tables stored in a directory as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from shelfmargin.schemas import TABLES


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name].columns).parquet(
        table_location(base_dir, name)
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, built so that the optimizer can eliminate joins with it."""
    null_struct = lit(None).cast(f"struct<{TABLES[name].columns}>")
    return spark.range(0).limit(0).select(null_struct.alias("row")).select("row.*")


def create_keys_df(
    spark: SparkSession, keys: Sequence[int] | Sequence[str], name: str, data_type: str
) -> DataFrame:
    """Create a single-column DataFrame from manually entered keys."""
    return spark.range(1).select(
        explode(lit(list(keys)).cast(f"array<{data_type}>")).alias(name)
    )
