"""Build rows from timestamped facts and compute their state after each hourly pass.

A *fact* is a group of columns set by one response, stored in a struct whose first field is the observation time.
Conflicts between facts of the same name are resolved by taking the maximum (last write wins). This merge is
associative, commutative and idempotent, so the result is the same whether facts arrive incrementally, late, duplicated
or in one batch. A running maximum gives the state at every intermediate hour.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from shelfmargin.functions.times import floor_to_minutes, timestamp_literal
from shelfmargin.operators.joins import find_hot_keys, lookup

HOUR = timedelta(hours=1)
# The only fact resolved by minimum (first write wins): the values from the response that created the row.
ORIGIN = "origin"

# Struct holding the stored columns that no response updates.
_REST = "rest"


@dataclass(frozen=True)
class HourRange:
    """A range of hourly passes from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime

    @property
    def start(self) -> Column:
        return timestamp_literal(self.first)

    @property
    def end(self) -> Column:
        return timestamp_literal(self.last + HOUR)

    def pass_of(self, fetched_col: str) -> Column:
        """Map a fetch time to the hourly pass that processes it. Late-arriving data goes to the first pass."""
        return greatest(next_full_hour(col(fetched_col)), self.start)

    def throughout(self, df: DataFrame) -> DataFrame:
        """Add a validity interval covering the whole range, for rows that no pass changes."""
        return df.withColumns({"since": self.start, "until": self.end})

    def at_last(self, states: DataFrame) -> DataFrame:
        return states.filter(col("until") == self.end)

    def abridged(
        self, states: DataFrame, *keep_cols: str, unless: Column | bool = False
    ) -> DataFrame:
        """Null out all columns except ``keep_cols`` and the interval bounds.

        Each key's final state and rows matching ``unless`` are left intact.
        """
        keep_all = (col("until") == self.end) | unless
        detail_cols = states.drop("since", "until", *keep_cols).columns
        return states.withColumns(
            {name: when(keep_all, col(name)) for name in detail_cols}
        )


@dataclass(frozen=True)
class FactSchema:
    """Defines how a table's columns are grouped into facts.

    ``columns`` lists each fact's columns, timestamp first. A ``tie`` column breaks ties between equal timestamps.
    ``stored`` holds SQL expressions for the timestamps that stored rows lack. A row is created by its ``founding``
    fact, and facts from earlier passes are discarded. If ``founding`` is not set, any fact creates the row.
    """

    key: str
    columns: Mapping[str, Sequence[str]]
    stored: Mapping[str, str]
    founding: str | None = None

    def of(self, df: DataFrame, *fact_names: str) -> DataFrame:
        """Extract the named facts and ``fetched`` time from incoming rows. A fact with no timestamp is null."""
        with_tiebreaker = df if "tie" in df.columns else df.withColumn("tie", lit(0))
        facts = (
            f"if(isnull({self.columns[name][0]}), null, {self._struct(name)}) AS {name}"
            for name in fact_names
        )
        return with_tiebreaker.filter(isnotnull(self.key)).selectExpr(
            self.key, "fetched", *facts
        )

    def of_stored(self, table: DataFrame) -> DataFrame:
        timestamped = table.withColumns(
            {name: F.expr(expr) for name, expr in self.stored.items()}
        )
        rest = ", ".join(
            [
                "true AS is_stored",
                *(name for name in table.columns if self._holder(name) == _REST),
            ]
        )
        facts = (f"{self._struct(name)} AS {name}" for name in self.columns)
        return timestamped.selectExpr(
            self.key, *facts, *([f"struct({rest}) AS {_REST}"] if self.founding else [])
        )

    def rows(self, states: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Keep the states in which the row exists and flatten the fact structs into ``columns``."""
        exists = " OR ".join(
            f"isnotnull({name})"
            for name in ([self.founding] if self.founding else self.columns)
        )
        top_level_cols = set(states.columns)
        return states.filter(exists).selectExpr(
            *(name if name in top_level_cols else self.path(name) for name in columns)
        )

    def path(self, column: str) -> str:
        """Return the nested field path of a table column within the fact structs."""
        return f"{self._holder(column)}.{column}"

    def merge(self, table: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge the output of ``resolve_facts`` into the table. Non-fact columns are set on insert only."""
        names = updates.drop(self.key).columns
        incoming = updates.withColumnsRenamed(
            {name: f"_incoming_{name}" for name in names}
        )
        joined = self.of_stored(table).join(
            incoming, self.key, "full" if self.founding in (None, *names) else "left"
        )

        def merge_column(name: str) -> Column:
            if name in self.columns:
                return (least if name == ORIGIN else greatest)(
                    name, f"_incoming_{name}"
                )
            return F.expr(f"if({_REST}.is_stored, {_REST}.{name}, _incoming_{name})")

        return self.rows(
            joined.withColumns({name: merge_column(name) for name in names}),
            table.columns,
        )

    def _struct(self, name: str) -> str:
        timestamp_col, *value_cols = self.columns[name]
        return (
            f"struct({', '.join([timestamp_col, 'bigint(tie) AS tie', *value_cols])})"
        )

    def _holder(self, column: str) -> str | None:
        matching_facts = (
            name for name, fact_cols in self.columns.items() if column in fact_cols
        )
        return None if column == self.key else next(matching_facts, _REST)


def resolve_facts(facts: Sequence[DataFrame], *group_cols: str | Column) -> DataFrame:
    """Resolve each fact to one value per group. Partial aggregation limits a hot key to one shuffled row per task."""
    combined = _union(facts)
    fact_names = [
        name for name, data_type in combined.dtypes if data_type.startswith("struct")
    ]
    return combined.groupBy(*group_cols).agg(
        *(_get_fact_aggregator(name)(name).alias(name) for name in fact_names)
    )


def resolve_facts_by_pass(
    hours: HourRange, schema: FactSchema, incoming: Sequence[DataFrame]
) -> DataFrame:
    """Resolve incoming facts to one update per key and hourly pass. ``since`` identifies the pass."""
    return resolve_facts(incoming, schema.key, hours.pass_of("fetched").alias("since"))


def prepare_fact_updates(
    hours: HourRange, schema: FactSchema, incoming: Sequence[DataFrame]
) -> DataFrame:
    """Prepare updates for ``build_timeline``, shuffling and pre-aggregating only the facts of hot keys.

    The resulting timeline is the same as with ``resolve_facts_by_pass``.
    """
    combined = _union(incoming)
    updates = combined.withColumn("since", hours.pass_of("fetched")).drop("fetched")
    if not (hot_keys := find_hot_keys(combined, schema.key)):
        return updates
    is_hot_key = col(schema.key).isin(hot_keys)
    return updates.filter(~is_hot_key).unionByName(
        resolve_facts_by_pass(hours, schema, [combined.filter(is_hot_key)])
    )


def build_timeline(
    hours: HourRange,
    schema: FactSchema,
    stored: Sequence[DataFrame],
    updates: DataFrame,
) -> DataFrame:
    """Return one row per state of each key's facts, valid from its pass (``since``) to the next update (``until``).

    The inputs may include facts from another table with the same key. Each key has at most one row per hour.
    """
    combined = _union(
        [*(facts.withColumn("since", hours.start) for facts in stored), updates]
    )
    window = Window.partitionBy(schema.key).orderBy("since")
    facts_if_exists = {name: when(col("_exists"), col(name)) for name in schema.columns}
    masked = combined.withColumn(
        "_exists", count(schema.founding).over(window) > 0
    ).withColumns(facts_if_exists)
    facts = (
        _get_fact_aggregator(name)(name).over(window).alias(name)
        for name in combined.drop(schema.key, "since").columns
    )
    until = coalesce(lead("since").over(window), hours.end).alias("until")
    return masked.select(schema.key, "since", until, *facts).filter(
        col("since") < col("until")
    )


def intersect_intervals(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the overlaps between intervals with the same join key. Assumes ``right`` has few intervals per key."""
    joined = lookup(
        left,
        right.withColumnsRenamed({"since": "_since", "until": "_until"}),
        join_key,
        "inner",
    )
    overlaps = joined.withColumns(
        {"since": greatest("since", "_since"), "until": least("until", "_until")}
    )
    return overlaps.filter(col("since") < col("until")).drop("_since", "_until")


def merge_adjacent_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each run of contiguous intervals for a key into a single interval."""
    window = Window.partitionBy(key).orderBy("since")
    non_empty = intervals.filter(col("since") < col("until"))
    flagged = non_empty.withColumn(
        "_opens", ~col("since").eqNullSafe(lag("until").over(window))
    )
    runs = flagged.withColumn("_run", count_if("_opens").over(window)).groupBy(
        key, "_run"
    )
    return runs.agg(F.min("since").alias("since"), F.max("until").alias("until")).drop(
        "_run"
    )


def next_full_hour(timestamp: Column) -> Column:
    return floor_to_minutes(timestamp, 60) + lit(HOUR)


def _get_fact_aggregator(name: str) -> Callable[[str | Column], Column]:
    return F.min if name == ORIGIN else F.max


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
