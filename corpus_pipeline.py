"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema, including any extra columns. Every stage handles text of any
length without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfmargin.llm import (
    decontamination,
    host_quality,
    jaccard_join,
    packing,
    suffix_dedup,
)
from shelfmargin.llm.corpus import Workspace
from shelfmargin.llm.queries import read_table
from shelfmargin.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality checks.

    Null or empty text counts as short. A null source is never rejected, and duplicate rows get the same result.
    """
    return host_quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last. Rows with null or blank text are never treated as duplicates, so all are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also appear in a document with a smaller id, and recompute ``n_chars``.

    Documents that become empty are dropped. Null ids sort last, rows with the same id are not deduplicated against
    each other, and null text stays null.
    """
    deduped_df = suffix_dedup.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows with null or empty text never match and are kept. Each row is checked independently, regardless of its id.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum, and its position in a training sequence.

    Null or empty text yields only the end token. Rows with null or duplicate ids are all packed.
    """
    return packing.assign_chunks(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.folder)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
