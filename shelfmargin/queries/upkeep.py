"""Change data capture and consistency audit queries for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.plans import changes, exports
from shelfmargin.queries._trial import run_trial


def keyed_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all ingested items and quotes, and return the columns whose values changed per row and response."""
    feed = run_trial(spark, folder, changes.keyed_change_feed).read("change_feed")
    return feed.selectExpr(
        "table_name",
        "row_key",
        "response_id",
        "version",
        "action",
        "columns.name AS changed",
    )


def audit_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return referential integrity violations, stale denormalised values and invalid counts in the stored tables."""
    return run_trial(spark, folder, exports.audit_stored_tables).read("audit_findings")
