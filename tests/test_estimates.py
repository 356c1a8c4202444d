"""Test approximate aggregates against exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, desc, when

from shelfmargin.learning.fees import estimate_fees
from shelfmargin.learning.holdout import is_held_out
from shelfmargin.learning.true_match import score_candidates
from shelfmargin.operators.profit import sales_rank_fraction
from shelfmargin.plans import learning
from shelfmargin.queries import freshness, matching, pricing, sql_definitions
from shelfmargin.queries._trial import run_trial
from shelfmargin.schemas import STAGES
from shelfmargin.sources.warehouse import read_table, read_tables
from tests.row_by_row import Tables
from tests.samples import xml
from tests.tables import make_df, collect_records, run_sql, values


def test_approx_profit_quantiles_are_within_one_percent_rank_error(spark, folder):
    sql = sql_definitions()
    profits_by_dept = defaultdict(list)
    for row in run_sql(
        folder,
        f"FROM ({sql['net_profit']}) JOIN ({sql['sales_rank_fraction']}) USING (asin) ORDER BY net",
    ):
        if row["dept"] is not None and row["net"] is not None:
            profits_by_dept[row["dept"]].append(row["net"])
    estimates = collect_records(pricing.approx_profit_quantiles(spark, folder))
    assert {row["dept"]: row["num_listings"] for row in estimates} == {
        dept: len(profits) for dept, profits in profits_by_dept.items()
    }
    for row in estimates:
        sorted_profits = profits_by_dept[row["dept"]]
        tolerance = 0.01 * row["num_listings"] + 1
        for percentile in (10, 50, 90):
            value = row[f"net_p{percentile}"]
            min_rank = bisect_left(sorted_profits, value) + 1
            max_rank = bisect_right(sorted_profits, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(sorted_profits)
                <= max_rank + tolerance
            )


def test_refresh_coverage_is_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_rows = run_sql(
        data_dir,
        f"""SELECT ts::DATE AS day, stage, count(DISTINCT event_id) AS num_events, count(DISTINCT asin) AS listings
        FROM stamp_events WHERE asin IS NOT NULL AND ts IS NOT NULL AND stage IN {STAGES} GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_records(
        freshness.approx_refresh_coverage(spark, data_dir).orderBy("day", "stage")
    )
    for estimate, exact_row in zip(estimates, exact_rows, strict=True):
        assert estimate.pop("approx_listings") == pytest.approx(
            exact_row.pop("listings"), rel=0.05, abs=2
        )
        assert estimate == exact_row


def test_fee_model_beats_mean_baseline_on_holdout_set(spark, folder):
    warehouse = run_trial(spark, folder, learning.learn_fee_estimates)
    predicted_fees = dict(
        values(warehouse.read("predicted_fees"), "asin", "predicted_fee")
    )
    priced_listings = [
        row for row in Tables(folder)["listings"].values() if (row["my_price"] or 0) > 0
    ]
    assert (
        predicted_fees.keys() == {row["asin"] for row in priced_listings}
        and min(predicted_fees.values()) >= 0
    )

    fees_by_holdout_flag = defaultdict(dict)
    for row in priced_listings:
        if (row["fees_est"] or 0) > 0:
            fees_by_holdout_flag[row["wm_id"] is not None and row["wm_id"] % 5 == 0][
                row["asin"]
            ] = float(row["fees_est"])
    mean_train_fee = mean(fees_by_holdout_flag[False].values())
    baseline_mae = mean(
        abs(fee - mean_train_fee) for fee in fees_by_holdout_flag[True].values()
    )
    model_mae = mean(
        abs(fee - predicted_fees[asin])
        for asin, fee in fees_by_holdout_flag[True].items()
    )
    assert model_mae < 0.5 * baseline_mae
    assert tuple(warehouse.read("fee_model_report").first()) == pytest.approx(
        (len(fees_by_holdout_flag[True]), model_mae, baseline_mae)
    )


def test_fee_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    listings_df, departments_df = read_tables(
        spark, data_dir, "listings", "departments"
    )
    perturbed_df = listings_df.withColumn(
        "fees_est", when(is_held_out(), 500).otherwise(col("fees_est"))
    )
    expected = values(
        pricing.learn_fee_estimates(spark, data_dir), "asin", "predicted_fee"
    )
    predictions_df = estimate_fees(
        sales_rank_fraction(perturbed_df.repartition(5), departments_df)
    )
    assert values(predictions_df, "asin", "predicted_fee") == expected


@pytest.mark.parametrize(
    "quotes, low, high", [([None, -1], 0, 0), ([4, 4], 4, 4), ([3, 5], 3, 5)]
)
def test_fees_are_predicted_from_few_quotes_and_for_unseen_departments(
    spark, quotes, low, high
):
    rows = [
        dict(asin=f"A{n}", wm_id=1, my_price=20, fees_est=fee, dept="")
        for n, fee in enumerate(quotes)
    ]
    listings_df = make_df(
        spark,
        "listings",
        [*rows, dict(asin="B", my_price=20, dept="Unseen", az_name="Mug")],
    )
    assert [
        low <= fee <= high
        for fee in values(estimate_fees(listings_df), "predicted_fee")
    ] == [True] * 3


def test_match_model_meets_accuracy_threshold_on_holdout_set(spark, folder):
    warehouse = run_trial(spark, folder, learning.learn_true_match)
    candidates = Tables(folder)["candidates"]
    labels_by_item = defaultdict(list)
    for row in collect_records(
        warehouse.read("candidate_scores").orderBy(desc("score"), "unique_id")
    ):
        assert 0 <= row["score"] <= 1 and row["chosen"] == (
            row["wm_id"] not in labels_by_item
        )
        labels_by_item[row["wm_id"]].append(candidates.pop(row["unique_id"])["verdict"])
    assert all(row["wm_id"] is None for row in candidates.values())

    top1_correct = [
        bool(labels[0])
        for wm_id, labels in labels_by_item.items()
        if wm_id % 5 == 0 and True in labels
    ]
    assert mean(top1_correct) >= 0.7
    assert tuple(warehouse.read("match_model_report").first()) == pytest.approx(
        (len(top1_correct), mean(top1_correct))
    )


def test_match_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    perturbed_df = read_table(spark, data_dir, "candidates").withColumn(
        "verdict", col("verdict") != is_held_out()
    )
    expected = values(
        matching.learn_true_match(spark, data_dir), "unique_id", "score", "chosen"
    )
    assert (
        values(
            score_candidates(perturbed_df.repartition(5)),
            "unique_id",
            "score",
            "chosen",
        )
        == expected
    )


def test_most_similar_candidate_is_chosen_when_no_labels_exist(spark):
    # The first XML document is intentionally truncated.
    xml_by_asin = {
        "A": "<ItemAttr",
        **{
            asin: xml("ItemAttributes/Title", f"Blue mug, {n}")
            for asin, n in zip("BCD", (6, 2, 2))
        },
    }
    rows = [
        dict(
            unique_id=asin,
            asin=asin,
            wm_id=1,
            wm_name="Blue Mug 2pk",
            item_attribs=attributes_xml,
        )
        for asin, attributes_xml in xml_by_asin.items()
    ]
    assert values(
        score_candidates(make_df(spark, "candidates", rows)).filter("chosen"), "asin"
    ) == ["C"]
