"""Apply changes from uploaded sheets to the purchase ledger."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from shelfmargin.functions.expiry import format_lot_labels, parse_lots
from shelfmargin.functions.ledger import total_units
from shelfmargin.operators.joins import lookup
from shelfmargin.operators.merge import apply_updates, incoming
from shelfmargin.operators.tables import lookup_in_order

PACKING_DETAILS = ("labeled", "lost", "pack_date", "notes")


def screen_inserts(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Validate sheet rows for insertion and add a rejection ``reason``. Each upload passes or fails as a whole.

    An upload is rejected for a ``bad_cell``, or for a ``key_clash`` if it has a duplicate or already stored key.
    Among the remaining uploads, each key is assigned to the earliest, and any other upload with that key clashes
    too. Each check compares an upload's key count to its row count, which avoids skew on heavily duplicated keys.
    """
    uploads = rows.groupBy("upload_id").agg(
        count("*").alias("num_rows"), F.max("bad_cell").alias("has_bad_cell")
    )
    new_keys = lookup(
        rows.select("upload_id", key).distinct(), stored.select(key), key, "left_anti"
    )
    uploads = uploads.join(
        new_keys.groupBy("upload_id").agg(count("*").alias("num_new")),
        "upload_id",
        "left",
    )

    valid = uploads.filter(
        ~col("has_bad_cell") & (col("num_new") == col("num_rows"))
    ).select("upload_id")
    owners = (
        lookup(new_keys, valid, "upload_id", "left_semi")
        .groupBy(key)
        .agg(F.min("upload_id").alias("upload_id"))
    )
    uploads = uploads.join(
        owners.groupBy("upload_id").agg(count("*").alias("num_owned")),
        "upload_id",
        "left",
    )

    owns_all_keys = col("num_rows").eqNullSafe(col("num_owned"))
    reason = when(col("has_bad_cell"), "bad_cell").when(~owns_all_keys, "key_clash")
    return lookup(
        rows, uploads.select("upload_id", reason.alias("reason")), "upload_id"
    )


def edit_purchases(
    purchases: DataFrame, last_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite columns from each purchase's last sheet row, and record that row's ID in ``edited_by_row``."""
    return apply_updates(
        purchases,
        last_rows,
        "purchase_id",
        columns,
        computed={"edited_by_row": incoming("row_id")},
    )


def packing_per_purchase(rows: DataFrame) -> DataFrame:
    """Sum the units of each purchase's packing rows, and keep the details from its last row."""
    last_row = max_by(struct("row_id", *PACKING_DETAILS), "row_id")
    totals = rows.groupBy("purchase_id").agg(
        F.sum(total_units("packing")).alias("packing"), last_row.alias("last")
    )
    return totals.select("purchase_id", "packing", "last.*")


def apply_packing(purchases: DataFrame, packing: DataFrame) -> DataFrame:
    """Add the units from ``packing_per_purchase`` to ``packed``, and overwrite the packing details."""
    computed = {
        "packed": total_units("packed") + incoming("packing"),
        "edited_by_row": incoming("row_id"),
    }
    return apply_updates(
        purchases, packing, "purchase_id", PACKING_DETAILS, computed=computed
    )


def expiry_lots(rows: DataFrame) -> DataFrame:
    """Parse each expiry row's lots into ``expire``, and set a rejection ``reason`` if parsing fails."""
    parsed = rows.withColumn("expire", parse_lots(col("lots")))
    return parsed.withColumn("reason", when(col("expire").isNull(), "unreadable_lots"))


def expiry_lot_labels(rows: DataFrame, purchases: DataFrame) -> DataFrame:
    """Format the stored lots of the purchases referenced by a sheet as display text, in sheet order."""
    labels = col("labels")
    formatted = purchases.withColumn("labels", format_lot_labels(col("expire"))).select(
        "purchase_id",
        when(array_size(labels) > 0, array_join(labels, ", ")).alias("all_lots"),
        get(labels, 0).alias("first_lot"),
    )
    return lookup_in_order(formatted, rows, "purchase_id", "row_id")


def replay_edits(
    target: DataFrame,
    key: str,
    edits: Sequence[DataFrame],
    summed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply edits from several sheets in a single pass, as if they were applied sequentially by ``row_id``.

    Each sheet overwrites the columns it contains, and blank cells become null. ``summed`` maps target columns to sheet
    columns that increment them instead. A target row only receives edits made after its ``created_by`` row, if any.
    """
    summed = summed or {}
    # Wrap values in structs to distinguish a blank cell from a column that is missing from the sheet.
    wrapped_edits = (
        sheet.select(
            key,
            "row_id",
            *(struct(name).alias(name) for name in sheet.drop(key, "row_id").columns),
        )
        for sheet in edits
    )
    all_edits = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_edits
    )
    created = target.filter(isnotnull("created_by")).select(key, "created_by")
    eligible = lookup(all_edits, created, key).filter(
        isnull("created_by") | (col("row_id") > col("created_by"))
    )

    overwrite_cols = all_edits.drop(key, "row_id", *summed.values()).columns
    changes = eligible.groupBy(key).agg(
        *(
            max_by(name, when(isnotnull(name), col("row_id"))).alias(name)
            for name in overwrite_cols
        ),
        *(
            F.sum(when(isnotnull(name), total_units(f"{name}.{name}"))).alias(name)
            for name in summed.values()
        ),
    )
    computed = {
        name: coalesce(incoming(name), struct(name))[name] for name in overwrite_cols
    }
    computed |= {
        name: coalesce(total_units(name) + incoming(delta_col), name)
        for name, delta_col in summed.items()
    }
    return apply_updates(target.drop("created_by"), changes, key, computed=computed)
