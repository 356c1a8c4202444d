"""Change data capture for the catalogue and listings: the old and new values that each response changed.

Responses are applied in fetch order and overwrite stored values. A single shuffle and sort by key yields both the
previous values and the version numbers. Hot keys, which have too many responses for one task, are processed in sorted
slices instead.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from shelfmargin.operators.joins import find_hot_keys, lookup
from shelfmargin.operators.merge import latest_per_key
from shelfmargin.operators.ordering import with_previous, with_exclusive_running_sum
from shelfmargin.operators.quotes import QUOTES
from shelfmargin.sources.retailer import ITEM_ATTRIBUTES

_ORDER = ("fetched", "response_id")
# Groups of columns that a response updates together.
_ITEM_GROUPS = {"item": ITEM_ATTRIBUTES, "place": ("path",)}
_LISTING_GROUPS = {quote.kind: quote.columns for quote in QUOTES}


def item_writes(observations: DataFrame) -> DataFrame:
    """Convert item observations to catalogue writes. Only a category search sets the path."""
    category = when(isnotnull("path"), struct("path")).alias("place")
    return _flatten_keyed_writes(
        observations.select(
            "wm_id", "seen", struct(*ITEM_ATTRIBUTES).alias("item"), category
        ),
        "wm_id",
    )


def listing_writes(responses: DataFrame) -> DataFrame:
    """Convert each result of a quote response to a listing write."""
    results = (
        quote.read(responses).select(
            "asin", "seen", struct(*quote.columns).alias(quote.kind)
        )
        for quote in QUOTES
    )
    return _flatten_keyed_writes(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results),
        "asin",
    )


def item_changes(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Return change records for the ``item_writes`` that insert an item or change one of its values."""
    return _changes("retail_items", items, writes, "wm_id", _ITEM_GROUPS, inserts=True)


def listing_changes(listings: DataFrame, writes: DataFrame) -> DataFrame:
    """Return change records for the ``listing_writes`` that change a value. A quote never inserts a listing."""
    return _changes(
        "listings", listings, writes, "asin", _LISTING_GROUPS, inserts=False
    )


def row_name() -> Column:
    """Build a row key that is unique across both tables."""
    return concat_ws("/", "table_name", "row_key").alias("row_name")


def assign_versions(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Convert each change's ``ordinal`` to a ``version``, continuing from its ``row_name`` entry in ``versions``."""
    joined = lookup(changes.withColumn("row_name", row_name()), versions, "row_name")
    return joined.withColumn("version", expr("coalesce(version, 0) + ordinal")).drop(
        "ordinal"
    )


def _flatten_keyed_writes(writes: DataFrame, key: str) -> DataFrame:
    return writes.filter(isnotnull(key)).select("*", "seen.*").drop("seen")


def _changes(
    table_name: str,
    stored: DataFrame,
    writes: DataFrame,
    key: str,
    groups: Mapping[str, Sequence[str]],
    inserts: bool,
) -> DataFrame:
    """Build change records, numbered per key by ``ordinal``. The stored row has a null timestamp, so it sorts first."""
    group_structs = (struct(*columns).alias(group) for group, columns in groups.items())
    baseline = stored.select(key, lit(True).alias("exists"), *group_structs)
    incoming_writes = writes.withColumn("exists", lit(inserts or None).cast("boolean"))
    lag_columns = {f"old_{group}": col(group) for group in ("exists", *groups)}
    tracked_fields = sorted(
        (column, group) for group, columns in groups.items() for column in columns
    )

    def has_changed(column: str, group: str) -> Column:
        return isnotnull(group) & ~col(f"old_{group}")[column].eqNullSafe(
            col(group)[column]
        )

    def build_diff(column: str, group: str) -> Column:
        old = col(f"old_{group}")[column]
        new = col(group)[column]
        is_array = stored.schema[column].dataType.typeName() == "array"
        old_text, new_text = (
            to_json(value) if is_array else value.cast("string") for value in (old, new)
        )
        diff = struct(
            lit(column).alias("name"),
            old_text.alias("old_value"),
            new_text.alias("new_value"),
        )
        return when(has_changed(column, group), array(diff)).otherwise(array())

    any_changed = reduce(
        operator.or_, (has_changed(*field) for field in tracked_fields)
    )
    is_change = isnotnull("response_id") & when(
        col("old_exists"), any_changed
    ).otherwise(col("exists"))
    changed = _ChangeTracker(key, lag_columns, is_change).of(baseline, incoming_writes)
    return changed.select(
        lit(table_name).alias("table_name"),
        col(key).cast("string").alias("row_key"),
        *_ORDER,
        "ordinal",
        when(col("old_exists"), "update").otherwise("insert").alias("action"),
        # Spark supports codegen for concat, but not for array_compact.
        concat(*(build_diff(*field) for field in tracked_fields)).alias("columns"),
    )


@dataclass(frozen=True)
class _ChangeTracker:
    """Pairs each response's last write per ``key`` with the previous values, and numbers the resulting changes."""

    key: str
    before: Mapping[str, Column]
    is_change: Column

    def of(self, baseline: DataFrame, writes: DataFrame) -> DataFrame:
        if not (hot_keys := find_hot_keys(writes, self.key)):
            return self._in_windows(baseline, writes)
        is_hot_key = col(self.key).isin(hot_keys)
        regular_changes = self._in_windows(
            baseline.filter(~is_hot_key), writes.filter(~is_hot_key)
        )
        return regular_changes.unionByName(
            self._in_slices(baseline.filter(is_hot_key), writes.filter(is_hot_key))
        )

    def _in_windows(self, baseline: DataFrame, writes: DataFrame) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(*_ORDER, "position")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        is_last = ~lead("response_id").over(window).eqNullSafe(col("response_id"))
        events = (
            baseline.unionByName(writes, allowMissingColumns=True)
            .withColumn("_last", is_last)
            .filter("_last")
        )
        previous = {
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in self.before.items()
        }
        changed = events.drop("_last").withColumns(previous).filter(self.is_change)
        return changed.withColumn("ordinal", row_number().over(window).cast("bigint"))

    def _in_slices(self, baseline: DataFrame, writes: DataFrame) -> DataFrame:
        events = baseline.unionByName(
            latest_per_key(writes, [self.key, *_ORDER], "position"),
            allowMissingColumns=True,
        )
        lagged = with_previous(events, self.before, _ORDER, [self.key])
        numbered = with_exclusive_running_sum(
            lagged.filter(self.is_change), lit(1), _ORDER, "ordinal", [self.key]
        )
        return numbered.withColumn("ordinal", col("ordinal") + 1)
