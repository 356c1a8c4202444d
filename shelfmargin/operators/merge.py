"""Key-based ``UPDATE`` and upsert operations, which Parquet does not support natively.

Updates overwrite a column regardless of the new value, so an incoming null clears the stored value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct, when


def incoming(name: str) -> Column:
    """Reference a column of ``changes`` in a ``computed`` or ``only_if`` expression."""
    return col(f"_incoming_{name}")


def is_at_least_as_recent(seen_col: str) -> Column:
    """Check whether the incoming row is at least as recent as the stored row, according to ``seen_col``."""
    return isnull(seen_col) | (incoming(seen_col) >= col(seen_col))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``.

    Map-side aggregation means that a hot key shuffles only one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, order).alias("_last"))
        .select(*keys, "_last.*")
    )


def first_and_last_per_key(
    changes: DataFrame, key: str, order: str, first_cols: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, but take ``first_cols`` from the row with the lowest ``order``."""
    if not first_cols:
        return latest_per_key(changes, key, order)
    last_cols = [name for name in changes.columns if name not in (key, *first_cols)]
    first = min_by(struct(*first_cols), order)
    last = max_by(struct(*last_cols), order)
    return (
        changes.groupBy(key)
        .agg(first.alias("_first"), last.alias("_last"))
        .select(key, "_first.*", "_last.*")
    )


def apply_updates(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    *,
    order: str | None = None,
    computed: Mapping[str, Column] | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Overwrite ``columns`` in target rows that match a change. Unmatched changes are ignored.

    Both sides must be unique by ``key``, unless ``order`` names a column for selecting the latest change per key.
    ``computed`` defines additional columns as expressions over the stored and ``incoming`` values.
    ``only_if`` is a predicate over both that must be true for the row to be updated.
    """
    if order:
        changes = latest_per_key(changes, key, order)
    joined = target.join(_mark_incoming(changes, key), key, "left")
    if only_if is not None:
        joined = joined.withColumn("_changed", col("_changed") & only_if)
    return _select_merged_columns(joined, target.columns, columns, computed)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    *,
    order: str | None = None,
    computed: Mapping[str, Column] | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Like ``apply_updates``, but also insert new keys, regardless of ``only_if``.

    The remaining columns of ``changes`` are set on insert only. With ``order``, duplicate keys are allowed and the
    result is the same as applying the changes sequentially: the first inserts and the last updates.
    """
    update_cols = {key, *columns, *(computed or {})}
    insert_only_cols = [
        name
        for name in changes.columns
        if name in target.columns and name not in update_cols
    ]
    if order:
        changes = first_and_last_per_key(changes, key, order, insert_only_cols)
    joined = target.withColumn("_stored", lit(True)).join(
        _mark_incoming(changes, key), key, "full"
    )
    if only_if is not None:
        joined = joined.withColumn(
            "_changed", col("_changed") & (isnull("_stored") | only_if)
        )
    return _select_merged_columns(
        joined, target.columns, columns, computed, insert_only_cols
    )


def flag_selected_rows(df: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    """Add ``_chosen``, which is true for rows whose key is in ``keys``, or for all rows if ``keys`` is None."""
    if keys is None:
        return df.selectExpr("*", "true AS _chosen")
    selected_keys = keys.select(key).distinct().selectExpr("*", "true AS _chosen")
    return df.join(selected_keys, key, "left").select(*df.columns, "_chosen")


def recompute(
    df: DataFrame, exprs: Mapping[str, Column], keys: DataFrame | None, key: str
) -> DataFrame:
    """Recompute columns for rows whose key is in ``keys``, or for all rows if ``keys`` is None."""
    if keys is None:
        return df.withColumns(dict(exprs))
    conditional_exprs = {
        name: when(col("_chosen"), expr).otherwise(
            col(name) if name in df.columns else None
        )
        for name, expr in exprs.items()
    }
    return (
        flag_selected_rows(df, keys, key).withColumns(conditional_exprs).drop("_chosen")
    )


def _mark_incoming(changes: DataFrame, key: str) -> DataFrame:
    renamed = (
        f"`{name}` AS `_incoming_{name}`" for name in changes.columns if name != key
    )
    return changes.selectExpr(f"`{key}`", "true AS _changed", *renamed)


def _select_merged_columns(
    joined: DataFrame,
    output_cols: Sequence[str],
    update_cols: Sequence[str],
    computed: Mapping[str, Column] | None,
    insert_only_cols: Sequence[str] = (),
) -> DataFrame:
    if computed:
        joined = joined.withColumns(
            {f"_incoming_{name}": expr for name, expr in computed.items()}
        )
        update_cols = [*update_cols, *computed]
    exprs = {
        name: f"if(_changed, `_incoming_{name}`, `{name}`) AS `{name}`"
        for name in update_cols
    }
    exprs |= {
        name: f"if(_stored, `{name}`, `_incoming_{name}`) AS `{name}`"
        for name in insert_only_cols
    }
    return joined.selectExpr(*(exprs.get(name, f"`{name}`") for name in output_cols))
