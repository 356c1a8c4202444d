"""Jobs that train the models, store their predictions and report evaluation metrics on held-out items."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmargin.learning import fees, true_match
from shelfmargin.operators.profit import sales_rank_fraction
from shelfmargin.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def learn_fee_estimates(warehouse: Warehouse) -> None:
    """Write ``predicted_fees`` for all priced listings, and the held-out error to ``fee_model_report``."""
    ranked = sales_rank_fraction(
        warehouse.read("listings"), warehouse.read("departments")
    )
    _store_predictions_and_report(
        warehouse,
        "predicted_fees",
        fees.estimate_fees(ranked),
        "fee_model_report",
        fees.held_out_error,
    )


def learn_true_match(warehouse: Warehouse) -> None:
    """Write ``candidate_scores``, and the held-out accuracy to ``match_model_report``."""
    scores = true_match.score_candidates(warehouse.read("candidates"))
    _store_predictions_and_report(
        warehouse,
        "candidate_scores",
        scores,
        "match_model_report",
        true_match.held_out_accuracy,
    )


def _store_predictions_and_report(
    warehouse: Warehouse,
    table: str,
    predictions: DataFrame,
    report_table: str,
    evaluate: Callable[[DataFrame], DataFrame],
) -> None:
    warehouse.replace(table, predictions)
    warehouse.settle()
    warehouse.replace(report_table, evaluate(warehouse.read(table)))
    warehouse.settle()
    logger.info("%s: %s", report_table, warehouse.read(report_table).first().asDict())
