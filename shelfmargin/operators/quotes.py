"""Apply marketplace responses for prices, fees, inventory and reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, when

from shelfmargin.operators.merge import (
    apply_updates,
    latest_per_key,
    flag_selected_rows,
)
from shelfmargin.sources import marketplace
from shelfmargin.sources.responses import filter_successful

REPORT_DONE = "_DONE_"


@dataclass(frozen=True)
class QuoteType:
    """A type of listing response, with its parser, the columns it updates and its refresh stage."""

    kind: str
    read: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    stage: str


BUY_BOX = QuoteType(
    "buy_box",
    marketplace.competitive_prices,
    ("comp_price", "trade_in", "ranks"),
    "az_comp_price",
)
OFFERS = QuoteType(
    "offers",
    marketplace.lowest_offers,
    ("lowest_fba", "lowest_merch"),
    "az_lowest_offer",
)
FEES = QuoteType("fees", marketplace.fee_estimates, ("my_price", "fees_est"), "az_fees")
QUOTES = (BUY_BOX, OFFERS, FEES)
QUOTE_KINDS = tuple(quote.kind for quote in QUOTES)


def latest_results(
    responses: DataFrame, quotes: Sequence[QuoteType] = QUOTES
) -> dict[QuoteType, DataFrame]:
    """Return the latest result per ASIN for each quote type."""
    return {
        quote: latest_per_key(quote.read(responses), "asin", "seen") for quote in quotes
    }


def apply_quotes(
    listings: DataFrame,
    results: Mapping[QuoteType, DataFrame],
    asins: DataFrame | None = None,
) -> DataFrame:
    """Update all listings, or only those in ``asins``, with the output of ``latest_results``."""
    updated = flag_selected_rows(listings, asins, "asin")
    for quote, quote_results in results.items():
        seen_col = f"{quote.kind}_seen"
        changes = quote_results.withColumnRenamed("seen", seen_col)
        updated = apply_updates(
            updated, changes, "asin", [*quote.columns, seen_col], only_if=col("_chosen")
        )
    return updated.drop("_chosen")


def requested_times(
    responses: DataFrame, quotes: Sequence[QuoteType] = QUOTES
) -> DataFrame:
    """Return one row per successful call and requested ASIN, with the fetch time in the stage's column.

    ASINs for which the call returned no result are included.
    """
    calls = filter_successful(responses, *(quote.kind for quote in quotes))
    stage_times = (
        when(col("kind") == quote.kind, col("fetched")).alias(quote.stage)
        for quote in quotes
    )
    return calls.select(
        explode("requested_keys").alias("asin"), "fetched", *stage_times
    ).dropna(subset="asin")


def quote_times(
    responses: DataFrame, quotes: Sequence[QuoteType] = QUOTES
) -> DataFrame:
    """Return the latest ``requested_times`` timestamp per ASIN and stage."""
    latest_times = (F.max(quote.stage).alias(quote.stage) for quote in quotes)
    return requested_times(responses, quotes).groupBy("asin").agg(*latest_times)


def latest_supply(responses: DataFrame) -> DataFrame:
    return latest_per_key(marketplace.inventory_supply(responses), "sku", "seen")


def apply_supply(
    skus: DataFrame, supply: DataFrame, only_if: Column | None = None
) -> DataFrame:
    """Update the FNSKU and unit counts of all SKUs, or those matching ``only_if``, from the latest supply data."""
    return apply_updates(
        skus, supply, "sku", ["fnsku", "processing", "available"], only_if=only_if
    )


def reconcile_reports(responses: DataFrame) -> DataFrame:
    """Join the latest request and report records to get each request's report ID and readiness."""
    requests = latest_per_key(
        marketplace.report_requests(responses), "request_id", "seen"
    ).alias("request")
    reports = latest_per_key(
        marketplace.extract_finished_reports(responses), "request_id", "seen"
    ).alias("report")
    return requests.join(reports, "request_id", "full").select(
        "request_id",
        coalesce("report.report_type", "request.report_type").alias("report_type"),
        "status",
        coalesce("request.report_id", "report.report_id").alias("report_id"),
        col("status").eqNullSafe(REPORT_DONE).alias("ready"),
    )
