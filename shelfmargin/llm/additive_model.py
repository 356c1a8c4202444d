"""A generalised additive model with pairwise interactions, trained by cyclic boosting on the full dataset.

The log-odds are a sum of lookup tables: one per feature, and one for each of the most strongly interacting pairs.
Boosting cycles through the tables, updating each with a shallow tree fitted over its bins. See Lou, Caruana, Gehrke and
Hooker, "Accurate intelligible models with pairwise interactions", 2013.

The examples are hash-partitioned into *bags* small enough for a single task. All bags share the same bins, so
averaging their tables is exactly equivalent to averaging their models.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, posexplode, xxhash64

from shelfmargin.llm.corpus import (
    ARRAY_ROW_SCHEMA,
    Workspace,
    to_array_row,
    group_round_robin,
    sum_arrays,
)

# Indices of the one or two features that key a lookup table.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each cycle adds one depth-2 tree per table, scaled by ``learning_rate``.

    ``smoothing`` shrinks leaves with few examples towards 0. ``bag_rows`` limits rows per task, not the training set.
    """

    cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.03
    smoothing: float = 4.0
    bins: int = 64
    pair_bins: int = 16
    num_pairs: int = 6
    bag_rows: int = 20_000


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``edges`` holds each feature's bin edges, and ``pair_edges`` the coarser ones for pair terms."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(features))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + self.contributions(features).sum(axis=0)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each feature row."""
        term_scores = [
            table.take(self.cells(term, features))
            for term, table in self.tables.items()
        ]
        return np.reshape(term_scores, (len(term_scores), len(features)))

    def cells(self, term: Term, features: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, features[:, idx])
            for idx, edges in zip(term, self._edges_of(term))
        ]
        return np.ravel_multi_index(bins, self.shape(term))

    def shape(self, term: Term) -> tuple[int, ...]:
        return tuple(len(edges) + 1 for edges in self._edges_of(term))

    def _edges_of(self, term: Term) -> list[np.ndarray]:
        return [
            (self.edges if len(term) == 1 else self.pair_edges)[idx] for idx in term
        ]


def fit(
    examples: DataFrame, num_features: int, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model of the probability ``target`` on ``features``, an array of finite half-precision values.

    Duplicate feature vectors are aggregated into one weighted row. Empty input gives a model that always predicts 0.5.
    """
    with Workspace(examples.sparkSession) as workspace:
        weighted = examples.groupBy("features").agg(
            F.count("*").alias("weight"), avg("target").alias("target")
        )
        weighted = workspace.keep(weighted)
        count, total, positive = weighted.selectExpr(
            "count(*)", "sum(weight)", "sum(weight * target)"
        ).first()
        if not count:
            return AdditiveModel([], [], 0.0)
        edges, pair_edges = _quantile_edges(
            weighted, num_features, (config.bins, config.pair_bins)
        )
        model = AdditiveModel(
            edges, pair_edges, math.log((positive + 0.5) / (total - positive + 0.5))
        )
        bags = _BagEnsemble(weighted, math.ceil(count / config.bag_rows), total)

        model = _boost_terms(
            model, [(idx,) for idx in range(num_features)], bags, config, config.cycles
        )
        return _boost_terms(
            model,
            _select_interaction_pairs(model, bags, config),
            bags,
            config,
            config.pair_cycles,
        )


@dataclass(frozen=True)
class _Bag:
    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def sums(
        self, log_odds: np.ndarray, cells: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Return the weighted sums of the log-loss residuals and Hessians for each table cell."""
        probs = _logistic(log_odds)
        stats = self.targets - probs, probs * (1 - probs)
        return np.reshape(
            [
                np.bincount(cells, self.weights * stat, math.prod(shape))
                for stat in stats
            ],
            (2, *shape),
        )


@dataclass(frozen=True)
class _BagEnsemble:
    examples: DataFrame
    count: int
    total_weight: int

    def mean(self, func: Callable[[_Bag], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each bag and average the results, weighted by each bag's total example weight."""

        def process_bag(rows: pa.Table) -> pa.Table:
            features = (
                rows["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(rows), -1)
            )
            order = np.lexsort(features.T)
            bag = _Bag(
                features[order],
                rows["target"].to_numpy()[order],
                rows["weight"].to_numpy()[order],
            )
            return pa.table(to_array_row(func(bag) * bag.weights.sum()))

        bagged = self.examples.withColumn(
            "bag", pmod(xxhash64("features"), lit(self.count))
        )
        return (
            sum_arrays(
                group_round_robin(bagged, "bag", self.count).applyInArrow(
                    process_bag, ARRAY_ROW_SCHEMA
                )
            )
            / self.total_weight
        )


def _quantile_edges(
    examples: DataFrame, num_features: int, bin_counts: Sequence[int]
) -> list[list[np.ndarray]]:
    """Compute exact quantile bin edges from weighted value counts. A feature has at most 65,536 distinct values."""
    exploded = examples.select(
        posexplode("features").alias("feature", "value"), "weight"
    )
    value_counts = (
        exploded.groupBy("feature", "value")
        .agg(F.sum("weight"))
        .toArrow()
        .sort_by("value")
    )
    feature, value, weight = (column.to_numpy() for column in value_counts.columns)

    def compute_edges(idx: int, num_bins: int) -> np.ndarray:
        values = value[feature == idx]
        cum_weights = np.cumsum(weight[feature == idx])
        ends = np.unique(
            np.searchsorted(
                cum_weights, np.arange(1, num_bins) * cum_weights[-1] / num_bins
            )
        )
        ends = (
            np.unique(np.minimum(ends, len(values) - 2))
            if len(values) > num_bins
            else np.arange(len(values) - 1)
        )
        return (values[ends] + values[ends + 1]) / 2

    return [
        [compute_edges(idx, num_bins) for idx in range(num_features)]
        for num_bins in bin_counts
    ]


def _boost_terms(
    model: AdditiveModel,
    terms: list[Term],
    bags: _BagEnsemble,
    config: BoostingConfig,
    cycles: int,
) -> AdditiveModel:
    """Return the model extended with one table per term, boosted on its current residuals."""

    def boost(bag: _Bag) -> np.ndarray:
        log_odds = model.log_odds(bag.features)
        tables = [
            (np.zeros(model.shape(term)), model.cells(term, bag.features))
            for term in terms
        ]
        for table, cells in tables * cycles:
            tree, _ = grow_tree(
                bag.sums(log_odds, cells, table.shape), config.smoothing
            )
            table += config.learning_rate * tree
            log_odds += config.learning_rate * tree.take(cells)
        return np.concatenate([table.ravel() for table, _ in tables])

    if not terms:
        return model
    flat_tables = np.split(
        bags.mean(boost), np.cumsum([math.prod(model.shape(term)) for term in terms])
    )
    new_tables = {
        term: table.reshape(model.shape(term))
        for term, table in zip(terms, flat_tables)
    }
    return replace(model, tables=model.tables | new_tables)


def _select_interaction_pairs(
    model: AdditiveModel, bags: _BagEnsemble, config: BoostingConfig
) -> list[Term]:
    """Select the feature pairs with the highest gain on the residuals from one split per feature."""
    pairs = list(combinations(range(len(model.edges)), 2))

    def score_pairs(bag: _Bag) -> np.ndarray:
        log_odds = model.log_odds(bag.features)
        histograms = (
            bag.sums(log_odds, model.cells(pair, bag.features), model.shape(pair))
            for pair in pairs
        )
        return np.array([grow_tree(hist, config.smoothing)[1] for hist in histograms])

    if not (pairs and config.num_pairs):
        return []
    return [
        pairs[idx]
        for idx in np.argsort(-bags.mean(score_pairs), kind="stable")[
            : config.num_pairs
        ]
    ]


def grow_tree(hist: np.ndarray, smoothing: float) -> tuple[np.ndarray, float]:
    """Fit a depth-2 tree to a histogram of residuals and Hessians. Return its table of Newton steps and its gain.

    A single feature is split greedily. A pair is split once per feature, and both splits are searched jointly because
    neither may yield any gain on its own.
    """
    if hist.ndim == 2:
        children = _find_best_split(hist, slice(0, hist.shape[1]), smoothing)
        leaves = [
            (bins,)
            for child in children
            for bins in _find_best_split(hist, child, smoothing)
        ]
    else:
        top_left = hist.cumsum(axis=1).cumsum(axis=2)
        rows = top_left[:, :, -1:]
        columns = top_left[:, -1:]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            rows - top_left,
            columns - top_left,
            total - rows - columns + top_left,
        )
        gains = sum(_gain(quadrant, smoothing) for quadrant in quadrants)
        row, column = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
        leaves = [
            (a, b)
            for a in (slice(row), slice(row, None))
            for b in (slice(column), slice(column, None))
        ]
    tree, gain = np.zeros(hist.shape[1:]), 0.0
    for leaf in leaves:
        residual = hist[0][leaf].sum()
        hessian = hist[1][leaf].sum()
        tree[leaf] = residual / (hessian + smoothing)
        gain += _gain((residual, hessian), smoothing)
    return tree, gain


def _find_best_split(hist: np.ndarray, bins: slice, smoothing: float) -> list[slice]:
    """Return the bin ranges on each side of the best split, or the whole range if no split improves the gain."""
    left = hist[:, bins].cumsum(axis=1)
    split = (
        bins.start
        + 1
        + int((_gain(left, smoothing) + _gain(left[:, -1:] - left, smoothing)).argmax())
    )
    return (
        [slice(bins.start, split), slice(split, bins.stop)]
        if split < bins.stop
        else [bins]
    )


def _gain(sums: Sequence, smoothing: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + smoothing)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
