"""Shared query helpers: default timestamps and trial runs of jobs against a scratch target."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from shelfmargin.sources.scratch import new_folder
from shelfmargin.sources.warehouse import Warehouse

# Queries never read the system clock. These are the defaults for "now" and for the start of an in-progress refresh.
AS_OF = datetime(2024, 1, 31)
SINCE = datetime(2024, 1, 29)


def trial_target(spark: SparkSession) -> str:
    return new_folder(spark, "trial")


def run_trial(
    spark: SparkSession, folder: str, job: Callable[..., object], *args, **kwargs
) -> Warehouse:
    """Run a job on the tables in ``folder`` and commit its output to a new scratch target."""
    with Warehouse(spark, folder, trial_target(spark)) as warehouse:
        job(warehouse, *args, **kwargs)
    return warehouse
