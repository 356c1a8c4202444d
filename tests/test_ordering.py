"""Compare partitioned scans with window functions, using many partitions and a skewed key with a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from shelfmargin.operators.ordering import (
    with_row_number,
    with_previous,
    with_exclusive_running_sum,
)
from tests.tables import assert_same_rows, collect_records


@pytest.fixture
def rows(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 > 0 THEN pmod(hash(id), 40) END AS team",
        "CASE WHEN pmod(hash(id, 1), 5) = 0 AND id NOT BETWEEN 500 AND 2500 THEN id % 11 END AS amount",
    )


def earlier(*partition_cols):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def test_row_numbers_are_consecutive_and_sorted(rows):
    order_by = [desc("team"), "id"]
    numbered_df = with_row_number(rows, order_by)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 12
    assert collect_records(numbered_df) == collect_records(
        rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


@pytest.mark.parametrize("within", [(), ("team",)])
def test_exclusive_running_sum_matches_window_sum(rows, within):
    expected_df = rows.withColumn(
        "total", coalesce(F.sum("amount").over(earlier(*within)), lit(0))
    )
    actual_df = with_exclusive_running_sum(
        rows, col("amount"), [desc("id")], "total", within
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


@pytest.mark.parametrize("within", [(), ("team",)])
def test_previous_values_propagate_across_all_null_partitions(rows, within):
    expected_df = rows.withColumn(
        "previous", last("amount", ignorenulls=True).over(earlier(*within))
    )
    actual_df = with_previous(rows, {"previous": col("amount")}, [desc("id")], within)
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_empty_input_returns_no_rows(rows):
    empty_df = rows.filter("id < 0")
    assert with_row_number(empty_df, ["id"]).isEmpty()
    assert with_previous(
        empty_df, {"previous": col("amount")}, ["id"], ["team"]
    ).isEmpty()
