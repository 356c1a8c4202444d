"""Compute hourly work list changes for any number of hours in one batch."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from shelfmargin.functions.times import timestamp_literal
from shelfmargin.operators.quotes import QUOTES
from shelfmargin.operators.timelines import HOUR, HourRange

# Maps each response kind to its work list.
WORK_LISTS = {
    "search": "categories",
    "match": "match_to_az",
    **{quote.kind: quote.stage for quote in QUOTES},
}

_ENTRY = ("work_list", "work_key", "last_done")


def entry_changes(
    initial_entries: DataFrame, entries: DataFrame, hours: HourRange
) -> DataFrame:
    """Return one row for each hour (``as_of``) at which a work list entry opens or closes.

    ``initial_entries`` are treated as opening one hour before the range starts. A completed key that becomes due
    again is a new entry.
    """
    carried_over = initial_entries.withColumns(
        {"since": timestamp_literal(hours.first - HOUR), "until": hours.start}
    )
    intervals = carried_over.unionByName(entries.withColumn("due_since", col("since")))
    bounds = explode(create_map(lit(True), "since", lit(False), "until")).alias(
        "opens", "as_of"
    )
    grouped = (
        intervals.select(*_ENTRY, "due_since", bounds)
        .filter(col("as_of") < hours.end)
        .groupBy(*_ENTRY, "as_of")
    )
    stays_open = (F.min("opens") != F.max("opens")).alias("stays")
    changes = grouped.agg(
        F.max("opens").alias("opens"), F.min("due_since").alias("due_since"), stays_open
    )
    return changes.filter(~col("stays")).drop("stays")


def get_open_entries(changes: DataFrame, hour: datetime) -> DataFrame:
    """Return the entries that are open as of ``hour``, with their ``due_since`` timestamps."""
    latest_change = max_by(struct("opens", "due_since"), "as_of").alias("last")
    entries = (
        changes.filter(col("as_of") <= timestamp_literal(hour))
        .groupBy(*_ENTRY)
        .agg(latest_change)
    )
    return entries.filter(col("last.opens")).select(*_ENTRY, "last.due_since")


def hourly_progress(
    changes: DataFrame, responses: DataFrame, hours: HourRange
) -> DataFrame:
    """Aggregate ``entry_changes`` output and responses into one row per hour (``as_of``) and work list.

    ``answered`` counts the distinct keys covered by the hour's responses; late responses count in the first hour.
    ``newly_due`` counts the entries added to the list in that hour, and ``worked_off`` counts those removed.
    """
    answered_keys = _answered_keys(responses, hours)
    changes_in_range = changes.filter(
        col("as_of").between(hours.start, timestamp_literal(hours.last))
    )
    all_hours = explode(
        sequence(hours.start, timestamp_literal(hours.last), lit(HOUR))
    ).alias("as_of")
    grid = (
        changes.sparkSession.range(1)
        .select(all_hours)
        .select("as_of", explode(lit(list(WORK_LISTS.values()))))
    )
    events = {
        "hour": grid,
        "answered": answered_keys.select("as_of", "work_list"),
        "inherited": changes.filter(col("as_of") < hours.start).select(
            hours.start, "work_list"
        ),
        "worked_off": changes_in_range.filter(~col("opens")).select(
            "as_of", "work_list"
        ),
        "newly_due": changes_in_range.filter("opens").select("as_of", "work_list"),
    }
    labeled_dfs = (
        df.toDF("as_of", "work_list").withColumn("event", lit(event))
        for event, df in events.items()
    )
    counts = (count_if(col("event") == event).alias(event) for event in events)
    net_change = col("newly_due") - col("worked_off")
    open_after = F.sum(col("inherited") + net_change).over(
        Window.partitionBy("work_list").orderBy("as_of")
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("as_of", "work_list")
        .agg(*counts)
        .withColumn("open_after", open_after)
        .withColumn("open_before", col("open_after") - net_change)
        .drop("hour", "inherited")
    )


def _answered_keys(responses: DataFrame, hours: HourRange) -> DataFrame:
    """Return the distinct keys that received a response, per hour and work list.

    Failed searches and matches count, consistent with the stored timestamps. Failed quotes do not.
    """
    keys = (
        when(col("kind") == "search", array("category_id"))
        .when(col("kind") == "match", col("wm_ids").cast("array<string>"))
        .when(isnull("error_code"), col("requested_keys"))
    )
    response_keys = responses.filter(col("kind").isin(*WORK_LISTS)).select(
        hours.pass_of("fetched").alias("as_of"),
        col("kind").alias("work_list"),
        explode(keys).alias("work_key"),
    )
    return (
        response_keys.replace(WORK_LISTS, subset="work_list")
        .filter(isnotnull("work_key"))
        .distinct()
    )
