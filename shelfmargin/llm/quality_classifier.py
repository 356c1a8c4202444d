"""Document quality classifier: an ``additive_model`` trained on the ``text_features`` of labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from shelfmargin.llm import additive_model, ragged
from shelfmargin.llm.additive_model import AdditiveModel, BoostingConfig
from shelfmargin.llm.corpus import (
    MAX_BROADCAST_KEYS,
    documents,
    select_aliased,
    materialize,
)
from shelfmargin.llm.text_features import FEATURES, measure
from shelfmargin.llm.texts import split_batches_by_bytes
from shelfmargin.operators.bloom import BloomFilter
from shelfmargin.operators.joins import lookup

_MODEL_SCHEMA = (
    "edges array<array<float>>, pair_edges array<array<float>>, intercept double, "
    "tables array<struct<term: array<int>, cells: array<double>>>"
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on the text of documents labelled 0 or 1 in the ``label_col`` column of ``labels``, joined on ``doc_id``.

    Null ids and other label values are ignored. Multiple labels for one id are averaged, and duplicate documents each
    count as a training example. If no document is labelled, the model scores every text 0.5.

    Text is never shuffled. A fixed-size Bloom filter on the labelled ids skips feature extraction for unlabelled texts.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            offsets = np.arange(len(batch) + 1) * len(FEATURES)
            values = measure(batch["text"]).astype(np.float32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "features": ragged.list_array(offsets, values.ravel()),
                }
            )

    typed_cols = col("doc_id").cast("long"), col("mark").try_cast("double")
    typed_labels = select_aliased(labels, doc_id="doc_id", mark=label_col).select(
        *typed_cols
    )
    targets = (
        typed_labels.filter(col("mark").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("mark").alias("target"))
    )
    flagged_docs = BloomFilter(targets, "doc_id", MAX_BROADCAST_KEYS).flag(
        documents(docs), "suspect"
    )
    doc_features = flagged_docs.filter("suspect").mapInArrow(
        extract_features, "doc_id long, features array<float>"
    )
    return additive_model.fit(
        lookup(doc_features, targets, "doc_id", "inner"), len(FEATURES), boosting
    )


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``score`` (the probability of label 1) and ``weakest``.

    ``weakest`` names the feature or feature pair with the most negative contribution, or is null if none is negative.

    Null text is scored as empty, and long texts are not truncated. The score depends only on the text, so ids may be
    null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    term_names = [
        None,
        *(" and ".join(FEATURES[index] for index in term) for term in model.tables),
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features = measure(batch["text"])
            weakest_idx = np.vstack(
                (np.zeros(len(batch)), model.contributions(features))
            ).argmin(axis=0)
            weakest_names = pa.array(term_names, pa.string()).take(weakest_idx)
            columns = {
                "doc_id": batch["doc_id"],
                "score": model.probabilities(features),
                "weakest": weakest_names,
            }
            yield pa.record_batch(columns)

    return documents(docs).mapInArrow(
        score_batches, "doc_id long, score double, weakest string"
    )


def save(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Write the model to a new directory so that later jobs can score other corpora with it."""
    edges, pair_edges = (
        [feature_edges.tolist() for feature_edges in arrays]
        for arrays in (model.edges, model.pair_edges)
    )
    tables = [
        (list(term), table.ravel().tolist()) for term, table in model.tables.items()
    ]
    materialize(
        spark.createDataFrame(
            [(edges, pair_edges, model.intercept, tables)], _MODEL_SCHEMA
        ),
        path,
    )


def load(spark: SparkSession, path: str) -> AdditiveModel:
    edges, pair_edges, intercept, tables = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    model = AdditiveModel(
        list(map(np.float32, edges)), list(map(np.float32, pair_edges)), intercept
    )
    model.tables.update(
        {tuple(term): np.reshape(cells, model.shape(term)) for term, cells in tables}
    )
    return model
