"""Find and drop training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_set,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from shelfmargin.llm.corpus import (
    Workspace,
    documents,
    restore_columns,
    row_key,
    anti_join_keys,
)
from shelfmargin.llm.positional_index import (
    WINDOW,
    IndexPrefilter,
    build_index,
    indexed_documents,
    search,
)
from shelfmargin.sources.scratch import checkpoint


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Index the documents and search them for word windows from the benchmark items (see ``positional_index``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match) and the matched
    ``item_ids`` as sorted strings. To check several benchmarks, build the index once and call ``overlap`` for each.

    A null text has no words, and texts and items are never truncated. Document IDs may be null or duplicated, and each
    row gets its own result. Item IDs are deduplicated; an item with a null ID counts toward ``n_hit`` but is not
    listed. Other columns are ignored. Either table may be empty.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = build_index(docs, workspace.new_folder())
        return checkpoint(
            overlap(
                index,
                search(index, benchmark, window, slop, location=workspace.new_folder()),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Return the rows in which ``measure_contamination`` finds no match, with all their columns.

    Every text is scanned in full, but the index stores only the positions that a search for this benchmark may need.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = build_index(
            docs,
            workspace.new_folder(),
            sieve=IndexPrefilter.of(benchmark, window, slop),
        )
        matches = search(
            index, benchmark, window, slop, location=workspace.new_folder()
        )
        contaminated_df = indexed_documents(index).join(
            matches, ["segment", "place"], "left_semi"
        )
        excluded_df = checkpoint(
            contaminated_df.select(struct("doc_id", "digest").alias("key"))
        )
    return restore_columns(
        anti_join_keys(documents(docs, carry=True), row_key("text"), excluded_df), docs
    )


def overlap(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the search matches for every document in the index."""
    match_stats_df = matches.groupBy("segment", "place").agg(
        _covered_length(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        indexed_documents(index)
        .join(match_stats_df, ["segment", "place"], "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _covered_length(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        count = acc["count"] + max_end - greatest(acc["reach"], span["start"])
        return struct(count.alias("count"), max_end.alias("reach"))

    return aggregate(
        sort_array(spans), expr("named_struct('count', 0L, 'reach', 0L)"), merge_span
    )["count"]
