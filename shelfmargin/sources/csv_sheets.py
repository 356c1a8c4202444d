"""Read and write worksheets as CSV files with a header, using a spreadsheet-compatible dialect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from shelfmargin.operators.ordering import with_row_number
from shelfmargin.sources.sheets import Sheet

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition to a new directory. Sort order is preserved across files ordered by name."""
    df.write.options(**_CSV_OPTIONS, quoteAll="true", lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Empty strings and nulls are indistinguishable, so both are read as null."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_upload(
    spark: SparkSession, path: str, sheet: Sheet, first_row_id: int
) -> DataFrame:
    """Read an edited CSV file or directory as a single upload with the ``sheet_rows`` schema.

    Columns are matched by header name, and undeclared columns are ignored. Rows are numbered from
    ``first_row_id``, which is also the upload ID and must be greater than all existing row IDs.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", enforceSchema="false"
    ).csv(path)
    if missing := [name for name in sheet.columns if name not in raw_df.columns]:
        raise ValueError(
            f"{path} lacks the columns {missing} of the sheet {sheet.name!r}"
        )
    cells_df = raw_df.select(
        array(*sheet.columns).alias("cells"),
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("line"),
    )
    return with_row_number(cells_df, ["file", "line"]).select(
        (col("position") + (first_row_id - 1)).alias("row_id"),
        lit(first_row_id).cast("bigint").alias("upload_id"),
        lit(sheet.name).alias("sheet"),
        "cells",
    )
