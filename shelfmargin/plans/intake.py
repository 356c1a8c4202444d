"""Ingest raw input: read it once, quarantine invalid records and archive a copy."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    raise_error,
    to_json,
    when,
    xxhash64,
)

from shelfmargin.operators.joins import key_range_predicate
from shelfmargin.schemas import TABLES
from shelfmargin.sources.bodies import RETAILER_KINDS
from shelfmargin.sources.responses import (
    classify_responses,
    decode,
    failed,
    deduplicate_new_responses,
    repartition_for_parsing,
    verdicts,
)
from shelfmargin.sources.sheets import Sheet, read_sheet, screen_uploads
from shelfmargin.sources.warehouse import Warehouse

APPLIED = "applied"


def ingest_responses(
    warehouse: Warehouse, *kinds: str, details: bool = True
) -> DataFrame:
    """Decode the raw responses of the given kinds, and quarantine failures with their error code."""
    responses = repartition_for_parsing(warehouse.read("responses"), *kinds)
    return _materialize_and_quarantine(
        warehouse, decode(responses, *kinds, details=details)
    )


def ingest_new_responses(
    warehouse: Warehouse, log_table: str, *kinds: str
) -> DataFrame:
    """Like ``ingest_responses``, but deduplicate, skip IDs already in ``log_table`` and append the new IDs to it."""
    responses = warehouse.read("responses").filter(col("kind").isin(*kinds))
    new_responses = deduplicate_new_responses(
        responses, known=warehouse.logged_keys(log_table, responses)
    )
    decoded = _materialize_and_quarantine(
        warehouse, decode(repartition_for_parsing(new_responses, *kinds), *kinds)
    )
    warehouse.append(log_table, decoded)
    return decoded


def ingest_response_statuses(warehouse: Warehouse, *kinds: str) -> DataFrame:
    """Like ``ingest_responses``, for jobs that only need the status of each call."""
    return _materialize_and_quarantine(
        warehouse, verdicts(warehouse.read("responses"), *kinds)
    )


def ingest_uploads(
    warehouse: Warehouse,
    sheet: Sheet,
    validate: Callable[[DataFrame], DataFrame] = screen_uploads,
) -> DataFrame:
    """Return a sheet's new, typed rows that pass ``validate``, and quarantine the rest with their rejection reason.

    Each row's outcome is committed together with its changes, so retries are idempotent.
    """
    rows = warehouse.keep(
        validate(
            get_unprocessed_rows(
                warehouse, read_sheet(warehouse.read("sheet_rows"), sheet)
            )
        )
    )
    warehouse.append(
        "sheet_outcomes", rows.withColumn("outcome", coalesce("reason", lit(APPLIED)))
    )
    warehouse.append("rejected_sheet_rows", rows.filter(col("reason").isNotNull()))
    return rows.filter(col("reason").isNull())


def get_unprocessed_rows(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Return rows with no recorded outcome. An ID reused for different content fails the job to prevent data loss."""
    outcomes = warehouse.read("sheet_outcomes")
    if not warehouse.is_new("sheet_outcomes"):
        outcomes = outcomes.filter(key_range_predicate(rows, "row_id"))
    processed = outcomes.select("row_id", col("fingerprint").alias("handled_as"))
    is_new = (
        when(isnull("handled_as"), True)
        .when(col("handled_as") == col("fingerprint"), False)
        .otherwise(
            raise_error(
                format_string(
                    "Row id %d was already used for another sheet row", "row_id"
                )
            )
        )
    )
    fingerprinted = rows.withColumn("fingerprint", xxhash64("sheet", to_json("cells")))
    return (
        fingerprinted.join(processed, "row_id", "left")
        .filter(is_new)
        .drop("handled_as")
    )


def archive_responses(warehouse: Warehouse) -> None:
    """Append responses not yet archived to ``response_archive``, partitioned by kind and outcome.

    The outcome is ``ok``, the error code of a retailer response, or ``failed``. Response bodies go directly from the
    scan to the writer.
    """
    responses = warehouse.read("responses")
    code = col("error_code")
    outcome = (
        when(code.isNull(), "ok")
        .when(col("kind").isin(*RETAILER_KINDS), code)
        .otherwise("failed")
    )
    new_responses = deduplicate_new_responses(
        responses, known=warehouse.logged_keys("archived_ids", responses)
    )
    warehouse.append("archived_ids", new_responses)
    warehouse.append(
        "response_archive",
        classify_responses(new_responses).withColumn("outcome", outcome),
    )


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Compact a log table into one directory, or rebucket a keyed table using the current configuration."""
    if table not in TABLES:
        raise ValueError(f"{table!r} is not one of the declared tables")
    warehouse.update(table, lambda df: df)


def _materialize_and_quarantine(warehouse: Warehouse, decoded: DataFrame) -> DataFrame:
    materialized = warehouse.keep(decoded)
    warehouse.log("failed_responses", failed(materialized))
    return materialized
