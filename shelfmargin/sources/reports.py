"""Parse tab-separated marketplace reports, resolving columns from each report's header."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
)

from shelfmargin.functions.values import money, non_empty, whole_number
from shelfmargin.operators.joins import lookup
from shelfmargin.sources.responses import deduplicate_new_responses

ColumnParsers = Mapping[str, Callable[[Column], Column]]

LISTING_REPORT_PARSERS = {
    "sku": non_empty,
    "asin": non_empty,
    "price": money,
    "quantity": whole_number,
}


def parse_deduplicated_reports(
    responses: DataFrame, columns: ColumnParsers = LISTING_REPORT_PARSERS
) -> DataFrame:
    """Deduplicate raw report responses and parse them with ``parse_report_lines``."""
    reports_df = deduplicate_new_responses(responses.filter(col("kind") == "report"))
    return parse_report_lines(reports_df, columns).select(
        "seen.response_id", "seen.line_no", *columns
    )


def parse_report_lines(
    responses: DataFrame, columns: ColumnParsers = LISTING_REPORT_PARSERS
) -> DataFrame:
    """Return one row per non-empty data line of each raw report. Responses are not deduplicated.

    ``columns`` maps header names to cell parsers. Report columns may appear in any order, and missing
    columns are null. ``seen`` orders lines by ``fetched``, response and ``line_no``, which counts every
    line of the body, starting at 1 for the header.
    """
    return (
        responses.filter(col("kind") == "report")
        .select("fetched", "response_id", split("body", r"\r?\n").alias("lines"))
        .withColumn("places", _get_column_indices(col("lines")[0], columns))
        .select(
            "fetched",
            "response_id",
            "places",
            posexplode("lines").alias("index", "line"),
        )
        .filter(col("index") > 0)
        .withColumn(
            "seen",
            struct("fetched", "response_id", (col("index") + 1).alias("line_no")),
        )
        .transform(_parse_cells, columns)
    )


def read_report_files(
    spark: SparkSession, path: str, columns: ColumnParsers = LISTING_REPORT_PARSERS
) -> DataFrame:
    """Parse a downloaded report file or directory like ``parse_report_lines``. Large files are split across tasks.

    ``fetched`` is the file's modification time in the session time zone.
    """
    line_position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched"),
        col("_metadata.file_path").alias("file"),
        line_position.alias("place"),
        regexp_replace("value", r"\A\x{FEFF}|\r\z", "").alias("line"),
    )
    header_aggs = F.min("place").alias("header_place"), _get_column_indices(
        min_by("line", "place"), columns
    ).alias("places")
    return (
        lookup(lines, lines.groupBy("file").agg(*header_aggs), "file")
        .filter(col("place") != col("header_place"))
        .withColumn("seen", struct("fetched", "file", "place"))
        .transform(_parse_cells, columns)
    )


def _get_column_indices(header: Column, columns: ColumnParsers) -> Column:
    return array(
        *(array_position(split(header, "\t"), name).cast("int") - 1 for name in columns)
    )


def _parse_cells(lines: DataFrame, columns: ColumnParsers) -> DataFrame:
    values = (
        parse(get("cells", col("places")[i])).alias(name)
        for i, (name, parse) in enumerate(columns.items())
    )
    return (
        lines.filter(col("line") != "")
        .withColumn("cells", split("line", "\t"))
        .select("seen", *values)
    )
