"""Queries for retailer and marketplace API usage."""

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.operators import usage
from shelfmargin.plans.usage import log_search_usage
from shelfmargin.queries._trial import run_trial
from shelfmargin.sources.warehouse import read_table


def usage_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored five-minute totals of search calls after loading the API call log."""
    return run_trial(spark, folder, log_search_usage).read("usage")


def usage_by_call_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return marketplace calls per minute, pivoted by call type."""
    return usage.usage_by_call_type(read_table(spark, folder, "api_calls"))


def trailing_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rolling 24-hour total of search calls at each time bucket with the retailer's daily limit."""
    return usage.trailing_usage(
        usage.search_usage(read_table(spark, folder, "api_calls"))
    )
