"""Sync the retailer's leaf categories with snapshots of its category tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, min_by, struct

from shelfmargin.operators.merge import upsert
from shelfmargin.schemas import SEEN
from shelfmargin.sources.responses import filter_successful
from shelfmargin.sources.retailer import taxonomy_leaves

NAMES = ("dept_name", "cat_name", "subcat_name")


def sync_taxonomy(taxonomy: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply successful snapshots in order: insert new leaves, rename existing ones and deactivate missing ones."""
    update_cols = [*NAMES, "update_uuid", "names_seen"]
    return mark_active(
        upsert(
            taxonomy,
            extract_leaf_observations(responses),
            "full_id",
            update_cols,
            order="seen",
        ),
        snapshots(responses),
    )


def extract_leaf_observations(responses: DataFrame) -> DataFrame:
    """Extract leaves from successful snapshots into the taxonomy's columns, tagged with their snapshot ID."""
    names_seen = col("seen").dropFields("cat_pos", "subcat_pos")
    return taxonomy_leaves(responses).withColumns(
        {
            "update_uuid": snapshot_id("seen"),
            "birthdate": col("fetched").cast("date"),
            "names_seen": names_seen,
        }
    )


def snapshots(responses: DataFrame) -> DataFrame:
    seen = struct("fetched", "response_id", lit(0)).cast(SEEN)
    return filter_successful(responses, "taxonomy").select(seen.alias("active_seen"))


def mark_active(taxonomy: DataFrame, known_snapshots: DataFrame) -> DataFrame:
    """Set ``active`` according to whether a leaf's snapshot ID matches the latest of ``known_snapshots``.

    Rows with no snapshot ID were entered manually and keep their existing flag.
    """
    updated = taxonomy.withColumn(
        "active_seen",
        coalesce(known_snapshots.select(F.max("active_seen")).scalar(), "active_seen"),
    )
    return updated.withColumn(
        "active", coalesce(col("update_uuid") == snapshot_id("active_seen"), "active")
    )


def mirror_taxonomy(
    mirror: DataFrame, before: DataFrame, after: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert categories into the mirror, preserving their original names and updating the ``active`` flag.

    ``before`` and ``after`` are the input and output of ``sync_taxonomy``. A new leaf takes its names
    from its last occurrence in the first snapshot that contains it.
    """
    positions_desc = (
        -col(f"seen.{name}") for name in ("position", "cat_pos", "subcat_pos")
    )
    sort_key = struct("fetched", "response_id", *positions_desc)
    incoming = (
        taxonomy_leaves(responses)
        .groupBy("full_id")
        .agg(min_by(struct(*NAMES), sort_key).alias("landed"))
    )
    stored = before.select("full_id", struct(*NAMES).alias("stored"))
    with_original_names = (
        after.drop(*NAMES)
        .join(stored, "full_id", "left")
        .join(incoming, "full_id", "left")
        .withColumns({name: coalesce("stored", "landed")[name] for name in NAMES})
    )
    return upsert(mirror, with_original_names, "full_id", ["active"])


def snapshot_id(seen_col: str) -> Column:
    return concat(lit("snapshot-"), col(seen_col)["response_id"])
