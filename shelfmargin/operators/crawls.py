"""Summarise crawls of the retailer's search and plan which pages to request next."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfmargin.functions.times import timestamp_literal
from shelfmargin.operators.merge import apply_updates, incoming, is_at_least_as_recent
from shelfmargin.operators.ordering import with_row_number, with_exclusive_running_sum
from shelfmargin.operators.usage import DAILY_CALL_LIMIT, bucket_totals
from shelfmargin.sources.responses import (
    ERROR_NO_BODY,
    ERROR_UNKNOWN_CATEGORY,
    ERROR_ZERO_TOTAL,
)

PAGE_SIZE = 25
# The retailer's search returns no items beyond this page.
LAST_PAGE = 40
# Error codes that indicate an empty category, and how long to wait before retrying it.
EMPTY_CODES = (ERROR_UNKNOWN_CATEGORY, ERROR_ZERO_TOTAL)
EMPTY_CATEGORY_COOLDOWN = timedelta(days=30)
UNKNOWN_TOTAL = -1


def crawl_attempts(responses: DataFrame) -> DataFrame:
    """Select the successful and failed search calls that belong to a crawl. Duplicate deliveries are kept."""
    return responses.filter(
        (col("kind") == "search") & col("crawl_id").isNotNull()
    ).select(
        "response_id",
        "fetched",
        "crawl_id",
        "category_id",
        "query",
        "error_code",
        "total_results",
    )


def crawl_outcomes(attempts: DataFrame) -> DataFrame:
    """Summarise deduplicated attempts per crawl.

    ``status`` is ``success`` or the error codes in first-seen order. ``total`` is the item count reported by the
    first page; after a failure it is 0 if the last error is in ``EMPTY_CODES``, otherwise ``UNKNOWN_TOTAL``.
    Calls with no response body are not billable. Attempts are pre-aggregated by error code, so a crawl may have
    any number of them. ``announced`` is the first total reported by any attempt.
    """
    totals = (total.alias(name) for name, total in _crawl_totals().items())
    return _classify_crawls(
        _aggregate_by_error_code(attempts).groupBy("crawl_id").agg(*totals)
    )


def running_crawl_outcomes(attempts: DataFrame, step_col: str) -> DataFrame:
    """Compute cumulative ``crawl_outcomes`` at each value of ``step_col`` where a crawl has an attempt."""
    window = Window.partitionBy("crawl_id").orderBy(step_col)
    totals = (total.over(window).alias(name) for name, total in _crawl_totals().items())
    has_next_in_step = (
        col(step_col).eqNullSafe(lead(step_col).over(window)).alias("goes_on")
    )
    return _classify_crawls(
        _aggregate_by_error_code(attempts, step_col)
        .select("crawl_id", step_col, has_next_in_step, *totals)
        .filter("NOT goes_on"),
        step_col,
    )


def add_category_status(crawls: DataFrame) -> DataFrame:
    """Add the taxonomy's status columns to each crawl. ``total_from`` is set only when the total is known."""
    sort_key = struct("finished", "crawl_id")
    return crawls.select(
        "*",
        col("category_id").alias("full_id"),
        sort_key.alias("status_from"),
        col("status").alias("success"),
        when(col("total") != UNKNOWN_TOTAL, sort_key).alias("total_from"),
        col("finished").alias("last_searched"),
        col("total").alias("num_items"),
    )


def record_crawl_status(taxonomy: DataFrame, crawls: DataFrame) -> DataFrame:
    """Update each category with its latest crawl status, and its latest known total and that crawl's finish time.

    The taxonomy tracks which crawls supplied these values, so only new or changed crawls need to be passed in.
    """
    groups = {"status_from": ["success"], "total_from": ["last_searched", "num_items"]}
    latest_values = (
        max_by(name, order_col).alias(name)
        for order_col, names in groups.items()
        for name in (order_col, *names)
    )
    outcomes = add_category_status(crawls).groupBy("full_id").agg(*latest_values)
    assignments = {
        name: when(
            incoming(order_col).isNotNull() & is_at_least_as_recent(order_col),
            incoming(name),
        ).otherwise(col(name))
        for order_col, names in groups.items()
        for name in (order_col, *names)
    }
    return apply_updates(taxonomy, outcomes, "full_id", computed=assignments)


def billed_calls(crawls: DataFrame) -> DataFrame:
    """Sum billable calls into five-minute buckets by crawl finish time."""
    return bucket_totals(
        crawls.select(
            col("finished").alias("ts"), col("billable_calls").alias("num_queries")
        )
    )


def categories_due(
    taxonomy: DataFrame, as_of: datetime, cooldown: timedelta = EMPTY_CATEGORY_COOLDOWN
) -> DataFrame:
    """Rank the categories due for a crawl, least recently searched first. Those never searched sort last.

    An empty category is retried only after ``cooldown`` has elapsed.
    """
    due = _filter_due_categories(taxonomy, as_of, cooldown).select(
        "full_id", "last_searched"
    )
    return with_row_number(due, _crawl_order()).select(
        "full_id", "position", "last_searched"
    )


def crawl_page_plan(
    taxonomy: DataFrame,
    as_of: datetime,
    calls_used: Column | int,
    limit: int = DAILY_CALL_LIMIT,
    cooldown: timedelta = EMPTY_CATEGORY_COOLDOWN,
) -> DataFrame:
    """Return one row per search page of the due categories, flagging those within the daily call budget.

    Once started, a category is crawled in full, so the last one scheduled may exceed the limit.
    """
    due = _filter_due_categories(taxonomy, as_of, cooldown).select(
        "full_id", "last_searched", _num_pages("num_items").alias("pages")
    )
    calls_before = col("pages_before") + calls_used
    return with_exclusive_running_sum(
        due, col("pages"), _crawl_order(), "pages_before"
    ).select(
        "full_id",
        explode(_start_indexes(col("pages"))).alias("start_index"),
        calls_before.alias("calls_before"),
        (calls_before < limit).alias("within_budget"),
    )


def keyword_page_plan(crawls: DataFrame) -> DataFrame:
    """Return one row per result page of each keyword's latest search, with ``landed`` true if already fetched.

    Pages are fetched in order, so n successful responses cover the first n pages. Keywords have no call budget.
    """
    searches = crawls.filter(isnull("category_id") & isnotnull("query"))
    latest_search = F.max(
        struct(
            "finished", "crawl_id", "successes", col("announced").alias("total_results")
        )
    )
    pages = posexplode(_start_indexes(_num_pages("last.total_results"))).alias(
        "page", "start_index"
    )
    is_fetched = (col("page") < col("successes")).alias("landed")
    return (
        searches.groupBy("query")
        .agg(latest_search.alias("last"))
        .select("query", "last.*", pages)
        .select("query", "start_index", "crawl_id", "total_results", is_fetched)
    )


def is_included() -> Column:
    return coalesce("include", lit(1)) == 1


def may_be_empty() -> Column:
    """Return whether the category's crawl status is null or in ``EMPTY_CODES``, in which case the cooldown applies."""
    return coalesce(col("success").isin(*EMPTY_CODES), lit(True))


def _aggregate_by_error_code(attempts: DataFrame, *step_cols: str) -> DataFrame:
    sort_key = struct("fetched", "response_id")
    return attempts.groupBy("crawl_id", *step_cols, "error_code").agg(
        count("*").alias("calls"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        min_by(struct("category_id", "query", "total_results"), sort_key).alias(
            "opening"
        ),
        F.min(
            when(isnotnull("total_results"), struct(sort_key, "total_results"))
        ).alias("announced"),
    )


def _crawl_totals() -> dict[str, Column]:
    code = col("error_code")
    is_failure = code.isNotNull()
    return {
        "opening": min_by("opening", "first"),
        "announced": F.min("announced"),
        "finished": F.max("last.fetched"),
        "successes": _sum_calls_where(~is_failure),
        "failures": _sum_calls_where(is_failure),
        "billable_calls": _sum_calls_where(~code.eqNullSafe(ERROR_NO_BODY)),
        "errors": collect_list(when(is_failure, struct("first", "error_code"))),
        "last_error": max_by(code, when(is_failure, col("last"))),
    }


def _classify_crawls(crawls: DataFrame, *step_cols: str) -> DataFrame:
    succeeded = col("failures") == 0
    error_codes = array_distinct(sort_array("errors")["error_code"])
    total = when(succeeded, col("opening.total_results")).when(
        col("last_error").isin(*EMPTY_CODES), 0
    )
    return crawls.select(
        *("crawl_id", *step_cols, "opening.category_id", "opening.query"),
        *("finished", "successes", "failures", "billable_calls"),
        when(succeeded, "success")
        .otherwise(array_join(error_codes, ","))
        .alias("status"),
        total.otherwise(UNKNOWN_TOTAL).alias("total"),
        col("announced.total_results").alias("announced"),
    )


def _num_pages(num_items: str) -> Column:
    return least(
        greatest(ceil(col(num_items) / PAGE_SIZE), lit(1)), lit(LAST_PAGE)
    ).cast("int")


def _start_indexes(num_pages: Column) -> Column:
    return sequence(lit(1), num_pages * PAGE_SIZE, lit(PAGE_SIZE))


def _filter_due_categories(
    taxonomy: DataFrame, as_of: datetime, cooldown: timedelta
) -> DataFrame:
    cooldown_elapsed = col("last_searched").isNull() | (
        col("last_searched") < timestamp_literal(as_of - cooldown)
    )
    return taxonomy.filter(
        col("active") & is_included() & (~may_be_empty() | cooldown_elapsed)
    )


def _crawl_order() -> list[Column]:
    return [col("last_searched").asc_nulls_last(), col("full_id")]


def _sum_calls_where(condition: Column) -> Column:
    return F.sum(when(condition, col("calls")).otherwise(0))
