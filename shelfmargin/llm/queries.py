"""Queries of the form ``query(spark, folder)`` that run each corpus operator on full tables with production settings.

Queries return sizes and digests instead of text and token ids, so results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from shelfmargin.llm import (
    decontamination,
    fill_in_middle,
    hilbert_shards,
    host_quality,
    jaccard_join,
    language_model,
    packing,
    phrase_dedup,
    quality_classifier,
    suffix_dedup,
    url_filter,
    whitening,
    wrapper_induction,
)
from shelfmargin.sources.tables import table_location

MIN_QUALITY = 0.3
NUM_COMPONENTS = 8
# Scale and zero point for quantizing embeddings to integers, which makes their sums exact.
GRID_STEPS, GRID_ORIGIN = 1024, 100_000
NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, name))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained on 6/7 of them. The rest are ``held_out``; null ids are never held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = language_model.train(
        docs.filter(~held_out), class_hint="lang", score_too=True
    )
    return model.own_scores.union(
        language_model.score(docs.filter(held_out), model)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.num_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL against the crawl policy. URLs that match no rule are allowed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    ).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics per document. A document is kept unless it or its source fails the quality rules."""
    return host_quality.evaluate_documents(read_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and length."""
    text = coalesce(col("text").cast("string"), lit(""))
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded = hilbert_shards.assign_shards(
        doc_metadata, SHARD_DIMENSIONS, NUM_SHARDS, tie_break=("doc_id", "text_crc32")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = packing.tokenize_and_chunk(read_table(spark, folder, "documents"))
    return packing.assign_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return jaccard_join.similar_documents(
        read_table(spark, folder, "documents"), count_links=False
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on removing byte substrings that occur in an earlier document."""
    return suffix_dedup.find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on removing all passages that occur more than once."""
    return phrase_dedup.remove_repeated_phrases(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    articles = wrapper_induction.extract_articles(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a classifier trained on 4/5 of the labels. The rest are ``held_out``."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _in_fold(0, of=5)
    model = quality_classifier.train(docs.filter(~held_out), labels.filter(~held_out))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored = quality_classifier.score(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "weakest",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top whitened components of each valid embedding and its exact ``deviation`` from the mean.

    A vector is invalid if any element has magnitude 1e15 or more. The deviation is null if it overflows 64 bits, or if
    a dimension's sum exceeds 50 bits, the limit for recovering it exactly from the mean.
    """
    quantize_expr = f"x -> if(abs(double(x)) < 1e15, floor({GRID_STEPS} * double(x)) + {GRID_ORIGIN}, null)"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, {quantize_expr}) AS x"
    )
    model = whitening.fit(vectors, NUM_COMPONENTS, "x")
    whitened = whitening.whiten(vectors, model, "x")
    count = lit(model.count).cast("long")
    sums = [
        round(total) if abs(total) < 2**50 else None
        for total in (model.mean * model.count).tolist()
    ]
    scaled_diffs = zip_with(
        "x",
        lit(sums).cast("array<long>"),
        lambda x, total: try_subtract(try_multiply(count, x), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    return (
        whitened.withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            "whitened",
            lit(model.explained.tolist())
            .cast("array<double>")[col("place")]
            .alias("explained"),
            lit(whitening.identity_error(whitened, model)).alias("identity_error"),
        )
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's layout for fill-in-the-middle training, with a round-trip check."""
    return fill_in_middle.fill_in_middle(
        read_table(spark, folder, "documents"), keep_text=False
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
