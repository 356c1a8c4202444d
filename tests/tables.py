"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmargin.schemas import INPUT_TABLES, TABLES
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming.landing import Feed

SOURCE_TABLES = (
    *INPUT_TABLES,
    *(
        "retail_items",
        "listings",
        "candidates",
        "listing_stamps",
        "purchases",
        "skus",
        "taxonomy",
        "departments",
    ),
)


def make_arrow_table(columns: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. ``columns`` is a table name in ``TABLES`` or a DDL schema. Omitted fields are null."""
    schema = StructType.fromDDL(
        TABLES[columns].columns if columns in TABLES else columns
    )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, columns: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, rows),
        TABLES[columns].columns if columns in TABLES else columns,
    )


def write_landing_file(feed: Feed, table: str, *rows: dict) -> None:
    pq.write_table(
        make_arrow_table(table, rows), Path(feed.landing, f"{uuid.uuid4()}.parquet")
    )


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column. Nulls sort first."""
    sorted_rows = [
        tuple(row.values())
        for row in collect_records(rows.orderBy(*columns).select(*columns))
    ]
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by Parquet scans. ``df`` must already have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Count the rows written by each shuffle. ``df`` must already have been collected with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def run_sql(source_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    extra = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


class WarehouseFixture:
    """Test warehouse with initially empty source tables and a target directory for job output."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.source = str(root / "source")
        self.target = str(root / "target")
        Path(self.source).mkdir(parents=True)
        self.put(**dict.fromkeys(SOURCE_TABLES, ()))

    def put(self, **tables: Iterable[dict]) -> None:
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(name, rows), f"{self.source}/{name}.parquet"
            )

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.source, self.target)

    def run(self, job: Callable[..., object], *args, **kwargs) -> None:
        with self.warehouse() as warehouse:
            job(warehouse, *args, **kwargs)

    def read(self, name: str, *columns: str) -> list:
        return values(self.warehouse().read(name), *columns)
