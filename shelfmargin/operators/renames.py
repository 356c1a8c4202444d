"""Apply marketplace ASIN changes to listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from shelfmargin.operators.graph import resolve_chain_ends
from shelfmargin.operators.joins import flag_keys, lookup, exclude_keys
from shelfmargin.operators.ordering import with_previous


def screen_renames(rows: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each rename, null if valid. Valid renames must be order-independent."""
    pairs = rows.select("old_asin", "new_asin").dropna().distinct()
    asins = pairs.select(explode(array("old_asin", "new_asin")).alias("asin"))
    conflicting_asins = (
        asins.groupBy("asin").count().filter(col("count") > 1).select("asin")
    )
    flagged = flag_keys(
        rows, conflicting_asins.toDF("old_asin"), "old_asin", "old_contested"
    )
    flagged = flag_keys(
        flagged, conflicting_asins.toDF("new_asin"), "new_asin", "new_contested"
    )
    reason = (
        when(col("old_asin").isNull() | col("new_asin").isNull(), "blank_asin")
        .when(col("old_asin") == col("new_asin"), "same_asin")
        .when(col("old_contested") | col("new_contested"), "asin_in_another_pair")
    )
    return flagged.select(*rows.columns, reason.alias("reason"))


def rename_mapping(valid_renames: DataFrame) -> DataFrame:
    """Deduplicate valid renames by ASIN pair, keeping the earliest sheet ``row_id``."""
    return valid_renames.groupBy("old_asin", "new_asin").agg(
        F.min("row_id").alias("row_id")
    )


def exclude_collisions(mapping: DataFrame, table: DataFrame) -> DataFrame:
    """Drop renames whose new ASIN already exists in the table."""
    return exclude_keys(
        mapping, table.select(col("asin").alias("new_asin")), "new_asin"
    )


def rekey_asin(
    table: DataFrame, mapping: DataFrame, annotate: bool = False
) -> DataFrame:
    """Apply the ASIN mapping to the table. If ``annotate`` is set, append each change to the row's notes."""
    is_renamed = col("rename").isNotNull()
    updates = {"asin": coalesce("rename.new_asin", "asin")}
    if annotate:
        updates["notes"] = when(is_renamed, _annotated_notes()).otherwise(col("notes"))
    return (
        lookup(table, _by_old_asin(mapping), "asin")
        .withColumns(updates)
        .select(*table.columns)
    )


def build_rename_audit(
    table: DataFrame, key: str, mapping: DataFrame, annotate: bool = False
) -> DataFrame:
    """Return one audit record for each row that ``rekey_asin`` changes, identified by its original key."""
    notes = _annotated_notes() if annotate else lit(None).cast("string")
    changed = lookup(table, _by_old_asin(mapping), "asin", "inner")
    return changed.select(col(key).alias("row_key"), "rename.*", notes.alias("notes"))


def follow_rename_chains(skus: DataFrame, rows: DataFrame) -> DataFrame:
    """Resolve each SKU's final ASIN as if all renames were applied sequentially in ``row_id`` order.

    A rename's successor is the first later rename of its new ASIN. Each rename therefore has at most
    one successor, and each SKU follows the chain that starts at the first rename of its ASIN.
    """
    renames = rows.filter(col("old_asin") != col("new_asin"))
    endpoints = array(
        struct(col("old_asin").alias("asin"), lit(True).alias("leaves")),
        struct(col("new_asin").alias("asin"), lit(False).alias("leaves")),
    )
    outgoing_row_id = when(col("leaves"), col("row_id"))
    asin_events = renames.select("row_id", inline(endpoints))
    timeline = with_previous(
        asin_events, {"next": outgoing_row_id}, [desc("row_id")], ["asin"]
    )
    edges = timeline.filter(~col("leaves")).select(
        col("row_id").alias("node"), "next", struct("row_id", "asin").alias("value")
    )
    start_nodes = renames.groupBy(col("old_asin").alias("asin")).agg(
        F.min("row_id").alias("node")
    )
    return lookup(
        skus.select("sku", "asin"),
        start_nodes.join(resolve_chain_ends(edges), "node"),
        "asin",
    ).select(
        "sku",
        col("asin").alias("first_asin"),
        coalesce("value.asin", "asin").alias("final_asin"),
        coalesce("length", lit(0)).alias("renames"),
        col("value.row_id").alias("last_row_id"),
    )


def _by_old_asin(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        col("old_asin").alias("asin"),
        struct("row_id", "old_asin", "new_asin").alias("rename"),
    )


def _annotated_notes() -> Column:
    return concat_ws(
        ". ",
        "notes",
        format_string(
            "asin changed from %s to %s", "rename.old_asin", "rename.new_asin"
        ),
    )
