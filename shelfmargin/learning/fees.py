"""Estimate marketplace fees for listings whose fee quote is missing or was rejected.

A fee is a commission (a department-specific percentage of the price) plus a handling charge. The handling
charge depends on product size, for which title words are a proxy. The fee is therefore modeled as linear in
the price-department interaction and the title words.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    HashingTF,
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from shelfmargin.functions.titles import extract_title_words
from shelfmargin.learning.holdout import is_held_out
from shelfmargin.operators.insights import NO_DEPARTMENT
from shelfmargin.sources.scratch import checkpoint

TITLE_BUCKETS = 1024
# Price scaling factor. Quotes above this price are downweighted because their variance grows with the price.
PRICE_SCALE = 25.0
# Regularization strength: a word or department with about this many quotes has its coefficient shrunk by half.
PRIOR_QUOTES = 1.0


def estimate_fees(ranked_df: DataFrame) -> DataFrame:
    """Compute ``predicted_fee`` for each priced listing. ``ranked_df`` is the output of ``sales_rank_fraction``.

    ``quoted_fee`` is the actual fee, if known. ``expected_net`` uses it and falls back to the prediction.
    """
    priced_df = checkpoint(
        ranked_df.filter(col("my_price") > 0).select(
            "asin",
            is_held_out().alias("held_out"),
            when(col("fees_est") > 0, col("fees_est").cast("double")).alias(
                "quoted_fee"
            ),
            (col("my_price") - col("wm_price")).cast("double").alias("margin"),
            (col("my_price").cast("double") / PRICE_SCALE).alias("price"),
            # Add a prefix because the encoder rejects empty category names.
            concat(lit("in "), coalesce("dept", lit(NO_DEPARTMENT))).alias(
                "department"
            ),
            extract_title_words(col("az_name")).alias("words"),
        )
    )
    predictions_df = _predict(priced_df)
    predicted_fee = bround(greatest("prediction", lit(0.0)), 2)
    expected_net = bround(col("margin") - coalesce("quoted_fee", predicted_fee), 2)
    return predictions_df.select(
        "asin",
        "held_out",
        "quoted_fee",
        predicted_fee.alias("predicted_fee"),
        expected_net.alias("expected_net"),
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the holdout mean absolute error of the model and of a mean-training-fee baseline."""
    mean_fee = estimates.filter(_is_training()).select(avg("quoted_fee")).scalar()
    errors_df = estimates.filter(
        col("held_out") & col("quoted_fee").isNotNull()
    ).select(
        F.abs(col("predicted_fee") - col("quoted_fee")).alias("model"),
        F.abs(mean_fee - col("quoted_fee")).alias("baseline"),
    )
    return errors_df.agg(
        count("*").alias("num_held_out"),
        avg("model").alias("model_error"),
        avg("baseline").alias("baseline_error"),
    )


def _is_training() -> Column:
    return col("quoted_fee").isNotNull() & ~col("held_out")


def _predict(priced_df: DataFrame) -> DataFrame:
    """Add ``prediction`` using ridge regression. The normal equation solver needs one pass per fit at any data size.

    A second fit downweights quotes with large residuals to limit the influence of outliers.
    If the quoted fees or all features have zero variance, fall back to the mean quoted fee.
    """
    df = priced_df.withColumn("weight", 1 / (1 + col("price") ** 2))
    agg_exprs = (F.sum("weight"), avg("quoted_fee"), stddev_pop("quoted_fee"))
    total_weight, mean_fee, fee_stddev = (
        df.filter(_is_training()).agg(*agg_exprs).first()
    )
    feature_model = (
        _build_feature_pipeline().fit(df.filter(_is_training())) if fee_stddev else None
    )
    if feature_model is None or not feature_model.stages[-1].selectedFeatures:
        return df.withColumn("prediction", lit(mean_fee or 0.0))

    df = feature_model.transform(df)
    regression = LinearRegression(
        labelCol="quoted_fee",
        weightCol="weight",
        solver="normal",
        standardization=False,
    )
    regression.setRegParam(PRIOR_QUOTES * fee_stddev / total_weight)
    first_fit = regression.fit(df.filter(_is_training())).summary
    weighted_sq_error = (col("quoted_fee") - col("prediction")) ** 2 * col("weight")
    penalty = 1 + coalesce(
        try_divide(weighted_sq_error, lit(first_fit.meanSquaredError)), lit(0)
    )
    reweighted_df = first_fit.predictions.withColumn(
        "weight", col("weight") / penalty**2
    ).drop("prediction")
    return regression.fit(reweighted_df).transform(df)


def _build_feature_pipeline() -> Pipeline:
    department_indexer = StringIndexer(
        inputCol="department", outputCol="index", stringOrderType="alphabetAsc"
    )
    return Pipeline(
        stages=[
            department_indexer.setHandleInvalid("keep"),
            OneHotEncoder(inputCol="index", outputCol="in_department"),
            Interaction(inputCols=["in_department", "price"], outputCol="commission"),
            HashingTF(
                inputCol="words",
                outputCol="handling",
                numFeatures=TITLE_BUCKETS,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["price", "commission", "handling"], outputCol="all_features"
            ),
            # A constant feature makes the normal equations singular, so Spark would fall back to an approximate solver.
            VarianceThresholdSelector(featuresCol="all_features", outputCol="features"),
        ]
    )
