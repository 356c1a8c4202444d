"""Decode raw API responses into parsed entries or error codes.

``decode`` scans the bodies once regardless of how many kinds are requested. The extractors in ``retailer`` and
``marketplace`` convert its much smaller output into typed rows.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfmargin.operators.bloom import BloomFilter
from shelfmargin.operators.joins import lookup, small_table_lookup
from shelfmargin.sources.bodies import read_body, read_header
from shelfmargin.sources.scratch import checkpoint

# Error codes match the values in stored crawl statuses. Error responses supply their own code.
ERROR_NO_BODY = "no_data_returned_from_api"
ERROR_MALFORMED = "ET.fromstring_error"
ERROR_NO_TOTAL = "totalResults_tag_not_found"
ERROR_ZERO_TOTAL = "totalResults_value_is_0"
ERROR_UNKNOWN_CATEGORY = "4003"

MAX_BROADCAST_IDS = 2_000_000


def decode(responses: DataFrame, *kinds: str, details: bool = True) -> DataFrame:
    """Parse the responses of the given kinds.

    Adds ``error_code``, ``total_results`` and one column per kind containing the body's entries as
    text. Only failed responses keep their ``body``. Duplicates are retained to avoid a shuffle, since most
    consumers keep only the latest value per key. Product ``details`` are needed only when storing
    ambiguous matches.
    """
    documents = (
        when(col("kind") == kind, read_body(kind, details)).alias(kind)
        for kind in kinds
    )
    parsed_df = _parse_once(responses.filter(col("kind").isin(*kinds)), *documents)
    classified_df = _with_response_status(
        parsed_df, coalesce(*(f"{kind}.header" for kind in kinds))
    )
    return classified_df.withColumns(
        {"body": _body_if_failed(), **{kind: col(f"{kind}.entries") for kind in kinds}}
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``total_results`` to responses of any kind, without parsing their entries.

    Otherwise valid XML received instead of JSON, such as a gateway status page, is classified as malformed.
    """
    parsed_df = _parse_once(responses, read_header().alias("header"))
    return _with_response_status(parsed_df, col("header")).drop("header")


def verdicts(responses: DataFrame, *kinds: str) -> DataFrame:
    """Classify responses like ``decode`` without parsing their entries, which is about three times as fast."""
    return classify_responses(responses.filter(col("kind").isin(*kinds))).withColumn(
        "body", _body_if_failed()
    )


def repartition_for_parsing(responses: DataFrame, *kinds: str) -> DataFrame:
    """Filter responses to the given kinds, and repartition if the partition count is below half the core count.

    For such small inputs, parsing costs far more than the shuffle. Larger inputs keep their partitioning.
    """
    df = responses.filter(col("kind").isin(*kinds))
    num_cores = responses.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    # Given enough cores, each task handles one kind and so writes to one directory of a table partitioned by kind.
    kind_index = array_position(lit(list(kinds)), col("kind")).cast("int")
    return df.repartitionById(
        num_cores,
        kind_index
        + len(kinds) * pmod(F.hash("response_id"), max(num_cores // len(kinds), 1)),
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate raw or decoded responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def deduplicate_new_responses(
    raw_df: DataFrame,
    known: DataFrame | None = None,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Deduplicate responses and exclude IDs in ``known``, without shuffling response bodies.

    Duplicates are identified by response ID and file position, and the duplicate list is broadcast. If it is too
    large, a Bloom filter is broadcast instead and an exact join recovers the false positives. Full rows are
    shuffled only for non-Parquet input.
    """
    known = raw_df.select("response_id").limit(0) if known is None else known
    try:
        row_position = concat_ws(
            ":", xxhash64("_metadata.file_path"), "_metadata.row_index"
        )
        indexed_df = raw_df.withColumn("_place", row_position)
    except AnalysisException:
        return (
            deduplicate_responses(raw_df)
            .join(known, "response_id", "left_anti")
            .select(raw_df.columns)
        )
    positions_df = indexed_df.select("response_id", "_place")
    position_to_keep = when(count("_place") == count("*"), F.min("_place")).alias(
        "_keeper"
    )
    grouped = positions_df.unionByName(known, allowMissingColumns=True).groupBy(
        "response_id"
    )
    duplicates_df = checkpoint(
        grouped.agg(count("*").alias("_copies"), position_to_keep).filter(
            col("_copies") > 1
        )
    )
    is_duplicate = isnotnull("_copies") & ~col("_place").eqNullSafe(col("_keeper"))
    if duplicates_df.count() <= max_broadcast_ids:
        return (
            indexed_df.join(broadcast(duplicates_df), "response_id", "left")
            .filter(~is_duplicate)
            .select(raw_df.columns)
        )

    joined_df = lookup(positions_df, duplicates_df, "response_id")
    bloom_filter = BloomFilter(
        joined_df.filter(is_duplicate), "_place", num_words=max_broadcast_ids
    )
    false_positives_df = (
        bloom_filter.flag(joined_df.filter(~is_duplicate), "_suspect")
        .filter("_suspect")
        .selectExpr("_place", "true _clear")
    )
    flagged_df = bloom_filter.flag(indexed_df, "_suspect")
    recovered_df = small_table_lookup(
        checkpoint(false_positives_df), "_place", max_broadcast_ids
    )(flagged_df.filter("_suspect"))
    return (
        flagged_df.filter("NOT _suspect")
        .select(raw_df.columns)
        .union(recovered_df.filter("_clear").select(raw_df.columns))
    )


def filter_successful(decoded: DataFrame, *kinds: str) -> DataFrame:
    return decoded.filter(col("kind").isin(*kinds) & isnull("error_code"))


def failed(decoded: DataFrame) -> DataFrame:
    return decoded.filter(isnotnull("error_code"))


def entries(decoded: DataFrame, *kinds: str) -> DataFrame:
    """Explode successful responses into one row per ``entry``, with its 1-based ``position``.

    ``seen`` orders entries across responses: by fetch time, then arrival, then position.
    """
    exploded_df = filter_successful(decoded, *kinds).select(
        "*", posexplode(coalesce(*kinds)).alias("index", "entry")
    )
    position = "index + 1 AS position"
    return exploded_df.selectExpr(
        "*", position, f"struct(fetched, response_id, {position}) AS seen"
    ).drop("index", *kinds)


def _parse_once(responses: DataFrame, *documents: Column) -> DataFrame:
    """Add parsed columns via a generator, since predicate pushdown through a projection would repeat the parsing."""
    return responses.select("*", inline(array(struct(*documents))))


def _with_response_status(parsed_df: DataFrame, header: Column) -> DataFrame:
    is_search = col("kind") == "search"
    code = header["code"]
    total = header["total"]
    error_code = (
        when(isnull("body"), ERROR_NO_BODY)
        .when(header.isNull(), ERROR_MALFORMED)
        .when(code.isNotNull(), code)
        .when(is_search & total.isNull(), ERROR_NO_TOTAL)
        .when(is_search & (total == 0), ERROR_ZERO_TOTAL)
        .when(header["other_format"], ERROR_MALFORMED)
    )
    has_total = is_search & (
        isnull("error_code") | (col("error_code") == ERROR_ZERO_TOTAL)
    )
    return parsed_df.withColumn("error_code", error_code).withColumn(
        "total_results", when(has_total, total)
    )


def _body_if_failed() -> Column:
    return when(isnotnull("error_code"), col("body"))
