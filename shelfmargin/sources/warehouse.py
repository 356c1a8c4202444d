"""Table storage with atomic multi-table commits.

Files are immutable. A commit writes each replaced table, the changed buckets of a keyed table, or the rows appended
to a log, into a new folder ``<target>/<table>/table_version=<id>``. It then publishes one small manifest,
``<target>/_commits/<number>.json``, that lists the current folders of every table. A run that fails before publishing
leaves the tables unchanged.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfmargin.schemas import INPUT_TABLES, TABLES
from shelfmargin.sources.buckets import (
    BUCKET_COLUMN,
    BucketSpec,
    choose_bucket_count,
    bucket_of,
    catalog_entry,
)
from shelfmargin.sources.csv_sheets import read_csv, write_csv
from shelfmargin.sources.files import Folder
from shelfmargin.sources.log_folders import (
    select_folders_to_compact,
    day_of,
    get_compaction_suffix,
)
from shelfmargin.sources.manifest import (
    TableFiles,
    read_latest_manifest,
    publish_manifest,
)
from shelfmargin.sources.scratch import ScratchTables
from shelfmargin.sources.tables import empty_table, scan_table

# Sized adaptively per file, with a false positive rate low enough to look up thousands of values at once.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.fpp#{}": "1e-7",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "12",
}
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSlice:
    """The ``rows`` of the buckets listed in ``numbers``, or all rows if the table has no ``buckets`` yet."""

    name: str
    rows: DataFrame
    buckets: BucketSpec | None = None
    numbers: frozenset[int] = frozenset()

    def arrange(self, changes: DataFrame) -> DataFrame:
        """Co-partition ``changes``, which must be unique by key, so that a join does not shuffle this slice."""
        return self.buckets.arrange(changes) if self.buckets else changes


@dataclass(frozen=True)
class _PendingWrite:
    mode: Literal["replace", "rewrite", "append", "export"]
    rows: DataFrame
    partition_by: Sequence[str] = ()
    buckets: frozenset[int] = frozenset()
    folded: frozenset[str] = frozenset()

    def spares(self, files: TableFiles | None) -> list[str]:
        """Return the existing folders that remain current after this write."""
        if files is None or self.mode in ("replace", "export"):
            return []
        if self.mode == "append":
            return [folder for folder in files.folders if folder not in self.folded]
        return [
            folder for folder in files.folders if bucket_of(folder) not in self.buckets
        ]


class Warehouse:
    """Reads tables and stages changes to them, committing when the ``with`` block exits.

    ``source`` holds the landed input and the initial tables, and is read-only. It may be the target
    of other runs, to test a job against their tables. ``target`` receives every later version. ``inputs`` supplies
    landed input as DataFrames instead of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._source = Folder(spark, source)
        if not self._source.exists():
            raise FileNotFoundError(source)
        self._target = Folder(spark, target).location
        self._commits = Folder(spark, f"{self._target}/_commits")
        self._inputs = dict(inputs or {})
        self._manifest = replace(
            read_latest_manifest(self._commits), source=self._source.location
        )
        base_source = read_latest_manifest(Folder(spark, f"{source}/_commits")).source
        self._base = (
            None
            if base_source in (None, self._source.location)
            else Warehouse(spark, base_source, source)
        )
        self._changes: dict[str, _PendingWrite] = {}
        self._written: dict[str, TableFiles] = {}
        self._own_folders: set[tuple[str, str]] = set()
        self._temporary = ExitStack()
        self._scratch = ScratchTables(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *details) -> None:
        try:
            if exc_type is None and (self._changes or self._written):
                self.commit()
        finally:
            self._changes.clear()
            self._written.clear()
            self._temporary.close()
            self._scratch.clear()

    def has(self, name: str) -> bool:
        inherited = self._base is not None and self._base.has(name)
        return (
            inherited
            or name in TABLES
            or name in self._changes
            or self._files(name) is not None
        )

    def is_new(self, name: str) -> bool:
        """Return whether the table has never been written, in either the target or the source."""
        if name in self._changes or self._files(name):
            return False
        return self._base.is_new(name) if self._base else not self._is_in_source(name)

    def read(self, name: str) -> DataFrame:
        """Return the table's current rows, including uncommitted changes."""
        if pending := self._changes.get(name):
            retained = pending.spares(self._files(name))
            return (
                self._read_folders(name, retained).unionByName(pending.rows)
                if retained
                else pending.rows
            )
        return self._stored(name)

    def read_days(self, name: str, days: DataFrame) -> DataFrame:
        """Read a log's partitions for the dates in the single-column ``days``, without listing other partitions."""
        if self.is_new(name):
            return self.read(name)
        day_str = coalesce(col("day").cast("string"), lit(_NULL_PARTITION))
        dates = {
            day for (day,) in days.toDF("day").select(day_str).distinct().collect()
        }
        files = self._files(name)
        if files is None or name in self._changes:
            return self.read(name).filter(day_str.isin(dates))
        return self._read_folders(
            name, [folder for folder in files.folders if day_of(folder) in dates]
        )

    def is_bucketed(self, name: str) -> bool:
        """Return whether the table is bucketed in the target, which lets ``merge`` skip unaffected buckets."""
        files = self._files(name)
        pending = self._changes.get(name)
        return bool(files and files.buckets) and (
            pending is None or pending.mode == "rewrite"
        )

    def holding(self, name: str, *keys: DataFrame) -> TableSlice:
        """Return the buckets of a keyed table that ``keys`` hash to. A join on the key does not shuffle them."""
        return self._excerpt(
            name, lambda buckets: buckets.holding(empty_table(self.spark, name), *keys)
        )

    def whole(self, name: str) -> TableSlice:
        """Return all buckets of a keyed table, for a full scan without a shuffle."""
        return self._excerpt(name, lambda buckets: frozenset(range(buckets.count)))

    def covering(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a keyed table that match the distinct ``keys``, with bucket pruning and no shuffle.

        An unbucketed table is returned in full, because filtering it would require a shuffle.
        """
        pruned = self.holding(name, keys)
        return (
            pruned.rows.join(pruned.arrange(keys), list(TABLES[name].key), "semi")
            if pruned.buckets
            else pruned.rows
        )

    def split(self, name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows ``covering`` the distinct ``keys`` and the remaining rows, without shuffling either."""
        matched_df = self.covering(name, keys)
        full_table = self.whole(name)
        unmatched_df = full_table.rows.join(
            full_table.arrange(keys), list(TABLES[name].key), "anti"
        )
        return matched_df, (
            unmatched_df if full_table.buckets else full_table.rows.limit(0)
        )

    def locations(self) -> dict[str, list[str]]:
        """Return the folders of each committed table. All others under the target are superseded."""
        tables = self._manifest.tables
        return {
            name: [self._location(name, folder) for folder in files.folders]
            for name, files in tables.items()
        }

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize rows for reuse by several changes. The result is valid until the ``with`` block exits."""
        return self._scratch.keep(rows, compression)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._changes[name] = _PendingWrite("replace", rows, partition_by)
        self.void_summaries(name)

    def void_summaries(self, name: str) -> None:
        """Invalidate this table's summary tables, forcing a rebuild after a change that left them stale."""
        for summary in (
            table_name
            for table_name, table in TABLES.items()
            if table.summary_of == name
        ):
            self._changes.pop(summary, None)
            if files := self._files(summary):
                self._written[summary] = replace(files, folders=[], buckets=0)

    def merge(
        self, name: str, merge_fn: Callable[..., DataFrame], *changes: DataFrame
    ) -> None:
        """Update a keyed table with ``merge_fn(rows, *changes)``. The changes need one row per key it may affect.

        Only the buckets of those keys are read and written, and only the changes are shuffled. An unbucketed table
        is bucketed on write.
        """
        self.rewrite(self.holding(name, *changes), merge_fn, *changes)

    def rewrite(
        self,
        table_slice: TableSlice,
        merge_fn: Callable[..., DataFrame],
        *changes: DataFrame,
    ) -> None:
        """Run the write phase of ``merge``, for jobs that need to read the affected rows first."""
        rows = merge_fn(table_slice.rows, *map(table_slice.arrange, changes))
        if table_slice.buckets is None:
            self._changes[table_slice.name] = _PendingWrite("replace", rows)
        elif table_slice.numbers:
            self._changes[table_slice.name] = _PendingWrite(
                "rewrite", rows, buckets=table_slice.numbers
            )

    def revise(
        self, name: str, transform: Callable[[DataFrame], DataFrame], *keys: DataFrame
    ) -> None:
        """Transform the buckets of ``keys``. The transform may join on another column or move rows between them."""
        table_slice = self.holding(name, *keys)
        self.rewrite(table_slice, lambda rows: table_slice.arrange(transform(rows)))

    def update(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the entire table."""
        self.replace(name, transform(self.read(name)))

    def export(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage the rows as the named CSV export, replacing the previous version, and return them."""
        self._changes[name] = _PendingWrite("export", rows)
        return rows

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows, which must be new to the table, without rewriting data already in the target."""
        dated_df = (
            rows.withColumn("day", _partition_date(name))
            if _is_date_partitioned(name)
            else rows
        )
        schema_df = (
            empty_table(self.spark, name)
            if name in TABLES
            else self.read(name) if self.has(name) else rows
        )
        new_df = dated_df.select(schema_df.columns)
        if _is_bucketed(name):
            self.merge(name, DataFrame.unionByName, new_df)
            self.void_summaries(name)
        elif self._is_in_source(name) and self.has(name):
            self.replace(name, self.read(name).unionByName(new_df), partition_by)
        elif pending := self._changes.get(name):
            self._changes[name] = replace(
                pending, rows=pending.rows.unionByName(new_df)
            )
        else:
            self._changes[name] = _PendingWrite("append", new_df, partition_by)

    def logged_keys(self, name: str, rows: DataFrame) -> DataFrame:
        """Return stored keys that ``rows`` may duplicate. Duplicates share a timestamp, so only those days are read."""
        stored_df = (
            self.read_days(name, rows.select(_partition_date(name)))
            if _is_date_partitioned(name)
            else self.read(name)
        )
        return stored_df.select(*TABLES[name].key)

    def unseen(self, name: str, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and drop those whose key is already in the table."""
        key_cols = list(TABLES[name].key)
        return rows.dropDuplicates(key_cols).join(
            self.logged_keys(name, rows), key_cols, "left_anti"
        )

    def log(self, name: str, rows: DataFrame) -> None:
        """Append only the ``unseen`` rows, so that redeliveries and reruns do not create duplicates."""
        self.append(name, self.unseen(name, rows))

    def remove_superseded(self, name: str) -> None:
        """Delete the folders of a working table that this run wrote and has since superseded with a later commit."""
        current_folders = {
            folder.partition("/")[0] for folder in self._files(name).folders
        }
        for table, folder in sorted(self._own_folders):
            if table == name and folder not in current_folders:
                Folder(self.spark, f"{self._target}/{name}").remove(folder)

    def run_once(self, step: str, run_id: str, job: Callable[[Self], None]) -> None:
        """Run and commit one step of a multi-step run, unless a previous attempt at that run already committed it."""
        if self._manifest.finished.get(step) != run_id:
            job(self)
            self.commit({step: run_id})

    def last_run(self, step: str) -> str | None:
        """Return the id of the last run that committed this step, in the target or the source."""
        return self._manifest.finished.get(step) or (
            self._base.last_run(step) if self._base else None
        )

    def side_by_side(self, *steps: Callable[[], object]) -> list:
        """Run steps concurrently and return their results. No step may use a table that another modifies."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
        return [future.result() for future in futures]

    def settle(self) -> None:
        """Flush pending writes concurrently, so that later changes read files instead of recomputing plans.

        The files are not published until the commit.
        """
        self.side_by_side(*(partial(self._settle, name) for name in self._changes))

    def commit(self, finished_steps: Mapping[str, str] | None = None) -> None:
        """Publish all changed tables atomically."""
        self.settle()
        self._manifest = publish_manifest(
            self._commits, self._manifest, self._written, finished_steps or {}
        )
        logger.info(
            "Commit %d to %s: %s",
            self._manifest.number,
            self._target,
            ", ".join(self._written),
        )
        self._written.clear()

    def _stored(self, name: str) -> DataFrame:
        if name in self._inputs:
            return self._inputs[name]
        if files := self._files(name):
            return self._read_folders(name, files.folders)
        if self._base:
            return self._base.read(name)
        if name not in TABLES:
            raise LookupError(f"There is no table {name!r} in {self._target}")
        if name in INPUT_TABLES or self._is_in_source(name):
            return scan_table(self.spark, self._source.location, name)
        return empty_table(self.spark, name)

    def _files(self, name: str) -> TableFiles | None:
        return self._written.get(name) or self._manifest.tables.get(name)

    def _is_in_source(self, name: str) -> bool:
        return self._files(name) is None and (
            self._base is not None or self._source.exists(f"{name}.parquet")
        )

    def _buckets(self, name: str) -> BucketSpec:
        return BucketSpec(*TABLES[name].key, self._files(name).buckets)

    def _excerpt(
        self, name: str, select_buckets: Callable[[BucketSpec], frozenset[int]]
    ) -> TableSlice:
        if not self.is_bucketed(name):
            return TableSlice(name, self.read(name))
        if name in self._changes:
            self._settle(name)
        files = self._files(name)
        buckets = self._buckets(name)
        bucket_ids = select_buckets(buckets)
        entry = self._temporary.enter_context(catalog_entry(self.spark))
        folders = {
            bucket_of(folder): folder
            for folder in files.folders
            if bucket_of(folder) in bucket_ids
        }
        rows = buckets.scan(
            self.spark, entry, files.columns, f"{self._target}/{name}", folders
        )
        return TableSlice(name, rows, buckets, bucket_ids)

    def _settle(self, name: str) -> None:
        self._written[name] = self._write(name, self._changes[name])
        if (
            self._changes.pop(name).mode == "append"
            and name in TABLES
            and TABLES[name].folded
        ):
            self._fold(name)
        elif self._needs_more_buckets(name):
            self._written[name] = self._write(
                name, _PendingWrite("replace", self._stored(name))
            )

    def _needs_more_buckets(self, name: str) -> bool:
        """Check the last bucket written before measuring the whole table, since unique hashed keys spread evenly."""
        files = self._files(name)
        if not (files.buckets and files.folders):
            return False
        size = Folder(self.spark, self._location(name, files.folders[-1])).num_bytes()
        return (
            self._buckets(name).are_outgrown(self.spark, size)
            and choose_bucket_count(self._stored(name)) > files.buckets
        )

    def _fold(self, name: str) -> None:
        while folders := select_folders_to_compact(self._files(name).folders):
            rows = self._read_folders(name, sorted(folders))
            self._written[name] = self._write(
                name, _PendingWrite("append", rows, folded=folders)
            )

    def _write(self, name: str, pending: _PendingWrite) -> TableFiles:
        files = self._files(name)
        version = files.version + 1 if files else 1
        folder = f"table_version={version:010d}-{uuid.uuid4().hex[:12]}{get_compaction_suffix(pending.folded)}"
        location = self._location(name, folder)
        schema_ddl = pending.rows.schema.toNullable().toDDL()
        self._own_folders.add((name, folder))
        if pending.mode == "export":
            write_csv(pending.rows, location)
            return TableFiles(version, "csv", schema_ddl, [folder], 0)
        write = self._write_buckets if _is_bucketed(name) else self._write_parquet
        return write(
            name,
            pending,
            folder,
            TableFiles(version, "parquet", schema_ddl, pending.spares(files), 0),
        )

    def _write_buckets(
        self, name: str, pending: _PendingWrite, folder: str, retained: TableFiles
    ) -> TableFiles:
        location = self._location(name, folder)
        is_replace = pending.mode == "replace"
        buckets = (
            BucketSpec(*TABLES[name].key, choose_bucket_count(self._stored(name)))
            if is_replace
            else self._buckets(name)
        )
        buckets.write(
            buckets.arrange(pending.rows) if is_replace else pending.rows, location
        )
        new_folders = self._subfolders(name, folder)
        if not (is_replace or pending.buckets.issuperset(map(bucket_of, new_folders))):
            raise ValueError(
                f"A merge into {name!r} made keys that its changes do not have"
            )
        return replace(
            retained, folders=[*retained.folders, *new_folders], buckets=buckets.count
        )

    def _write_parquet(
        self, name: str, pending: _PendingWrite, folder: str, retained: TableFiles
    ) -> TableFiles:
        _build_parquet_writer(name, pending).parquet(self._location(name, folder))
        new_folders = (
            self._subfolders(name, folder) if _is_date_partitioned(name) else [folder]
        )
        schema_ddl = self._files(name).columns if retained.folders else retained.columns
        return replace(
            retained, columns=schema_ddl, folders=[*retained.folders, *new_folders]
        )

    def _subfolders(self, name: str, folder: str) -> list[str]:
        return [
            f"{folder}/{subfolder}"
            for subfolder in Folder(
                self.spark, self._location(name, folder)
            ).subfolders()
        ]

    def _read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        files = self._files(name)
        locations = [self._location(name, folder) for folder in folders]
        if files.format == "csv":
            return read_csv(self.spark, locations[0], files.columns)
        reader = self.spark.read.schema(f"{files.columns}, table_version string")
        return (
            reader.option("basePath", f"{self._target}/{name}")
            .parquet(*locations)
            .drop("table_version", BUCKET_COLUMN)
        )

    def _location(self, name: str, folder: str) -> str:
        return f"{self._target}/{name}/{folder}"


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open a source or target folder to read its current tables."""
    return Warehouse(
        spark,
        read_latest_manifest(Folder(spark, f"{folder}/_commits")).source or folder,
        folder,
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return list(map(open_warehouse(spark, folder).read, names))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return open_warehouse(spark, folder).read(name)


def _build_parquet_writer(name: str, pending: _PendingWrite) -> DataFrameWriter:
    # Rebalance so that each task does not write a small file to every date partition.
    rows = (
        pending.rows.hint("rebalance", "day")
        if _is_date_partitioned(name)
        else pending.rows
    )
    writer, table = rows.write, TABLES.get(name)
    if table and table.searched_by:
        options = {
            option.format(table.searched_by): value
            for option, value in _BLOOM_FILTER_OPTIONS.items()
        }
        writer = rows.sortWithinPartitions(
            *table.partition_by, table.searched_by
        ).write.options(**options)
    return writer.partitionBy(*(table and table.partition_by or pending.partition_by))


def _is_bucketed(name: str) -> bool:
    return name in TABLES and TABLES[name].bucketed


def _is_date_partitioned(name: str) -> bool:
    return name in TABLES and TABLES[name].dated_by is not None


def _partition_date(name: str) -> Column:
    return col(TABLES[name].dated_by).cast("date")
