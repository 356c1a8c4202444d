"""Resolve ambiguous matches by selecting the candidate listing that is the same product as the item.

Each candidate's features range from mismatch (-1) to match (1), with 0 for unknown. A logistic
regression trained on the labeled candidates learns the feature weights.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from shelfmargin.functions.titles import (
    normalize_identifier,
    extract_title_numbers,
    extract_title_words,
)
from shelfmargin.functions.values import integer, non_empty
from shelfmargin.learning.holdout import is_held_out
from shelfmargin.operators.candidates import (
    candidate_attributes,
    pack_sizes,
    pack_sizes_match,
)
from shelfmargin.operators.joins import flag_keys
from shelfmargin.sources.scratch import checkpoint

# Overlap ratios are quantized into this many steps to bound the number of distinct feature vectors.
OVERLAP_STEPS = 4
REG_PARAM = 0.01


def score_candidates(candidates_df: DataFrame) -> DataFrame:
    """Score each candidate with a non-null ``wm_id`` from 0 to 1, and flag each item's top candidate as ``chosen``."""
    features = _build_match_features()
    enriched_df = pack_sizes(
        candidate_attributes(candidates_df.filter(col("wm_id").isNotNull()))
    )
    features_df = checkpoint(
        enriched_df.select(
            "unique_id",
            "wm_id",
            "asin",
            is_held_out().alias("held_out"),
            "verdict",
            array(*features).alias("signals"),
        )
    )
    intercept, weights = _fit(
        features_df.filter(col("verdict").isNotNull() & ~col("held_out")), len(features)
    )
    log_odds = sum(
        (col("signals")[i] * weight for i, weight in enumerate(weights)), lit(intercept)
    )
    scored_df = features_df.withColumn(
        "score", bround(1 / (1 + exp(-log_odds)), 6)
    ).drop("signals")
    best_df = scored_df.groupBy("wm_id").agg(
        min_by("unique_id", struct(-col("score"), "unique_id")).alias("unique_id")
    )
    return flag_keys(scored_df, best_df, "unique_id", "chosen")


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with the top-1 accuracy over holdout items that have a true match."""
    items_df = (
        scored.filter(col("held_out") & col("verdict"))
        .groupBy("wm_id")
        .agg(F.max("chosen").alias("right"))
    )
    return items_df.agg(
        count("*").alias("num_held_out"),
        avg(col("right").cast("int")).alias("share_right"),
    )


def _fit(train_df: DataFrame, num_features: int) -> tuple[float, list[float]]:
    """Fit the model and return its intercept and weights. Use equal weights unless both classes are present.

    Rows are pre-aggregated by feature vector and label, so solver iterations never rescan the candidates.
    """
    counts_df = checkpoint(train_df.groupBy("signals", "verdict").count())
    if counts_df.select(count_distinct("verdict")).first()[0] < 2:
        return 0.0, [1.0] * num_features
    examples_df = counts_df.select(
        array_to_vector(col("signals")).alias("features"),
        col("verdict").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=REG_PARAM, tol=1e-4).fit(
        examples_df
    )
    return model.intercept, model.coefficients.toArray().tolist()


def _build_match_features() -> list[Column]:
    has_titles = ~col("wm_missing") & ~col("az_missing")
    wm_pack = when(~col("wm_missing"), coalesce("wm_pack", lit(1)))
    wm_words = extract_title_words(col("wm_name"))
    az_words = extract_title_words(col("title"))
    wm_numbers = extract_title_numbers(col("wm_name"))
    az_numbers = extract_title_numbers(col("title"))
    similarities = [
        when(has_titles, pack_sizes_match()),
        wm_pack == integer(col("package_quantity")),
        wm_pack == integer(col("number_of_items")),
        when(has_titles, _overlap_ratio(wm_words, az_words)),
        when(has_titles, _overlap_ratio(wm_numbers, az_numbers)),
        when(has_titles, array_size(array_except(az_numbers, wm_numbers)) == 0),
        _matches_any("wm_brand", "brand", "manufacturer", "label", "publisher"),
        _matches_any("wm_model", "model", "part_number"),
    ]
    return [
        coalesce(similarity.cast("double") * 2 - 1, lit(0.0))
        for similarity in similarities
    ]


def _overlap_ratio(item_tokens: Column, candidate_tokens: Column) -> Column:
    ratio = try_divide(
        array_size(array_intersect(item_tokens, candidate_tokens)),
        array_size(item_tokens),
    )
    return floor(ratio * OVERLAP_STEPS) / OVERLAP_STEPS


def _matches_any(item_col: str, *candidate_cols: str) -> Column:
    """Check whether any candidate column equals ``item_col`` after normalization; null if either side has no value."""
    item_value, *candidate_values = (
        non_empty(normalize_identifier(col(name)))
        for name in (item_col, *candidate_cols)
    )
    return greatest(*(item_value == value for value in candidate_values))
