import random

import pytest
from pyspark.sql.functions import col, lit

from shelfmargin.operators.joins import select_by_keys
from shelfmargin.operators.merge import apply_updates, incoming, recompute, upsert
from shelfmargin.operators.stamps import record_stamps
from tests.tables import assert_same_rows, make_df, collect_records, values

SCHEMA = "key int, updated int, fixed int, untouched int"


@pytest.mark.parametrize("merge", [upsert, apply_updates])
def test_merge_matches_sequential_updates_and_is_idempotent(spark, merge):
    rng = random.Random(2)

    def random_value():
        return rng.choice([None, *range(3)])

    target_rows = [
        dict(
            key=key,
            updated=random_value(),
            fixed=random_value(),
            untouched=random_value(),
        )
        for key in range(0, 200, 2)
    ]
    changes = [
        dict(
            key=rng.randrange(200),
            updated=random_value(),
            fixed=random_value(),
            turn=seq,
        )
        for seq in range(400)
    ]
    expected = {row["key"]: dict(row) for row in target_rows}
    for change in changes:
        if merge is upsert:
            expected.setdefault(
                change["key"],
                dict(
                    key=change["key"],
                    updated=None,
                    fixed=change["fixed"],
                    untouched=None,
                ),
            )
        expected.get(change["key"], {})["updated"] = change["updated"]

    changes_df = make_df(
        spark,
        "key int, updated int, fixed int, turn int",
        rng.sample(changes, len(changes)),
    )
    merged_df = merge(
        make_df(spark, SCHEMA, target_rows),
        changes_df,
        "key",
        ["updated"],
        order="turn",
    )
    assert_same_rows(collect_records(merged_df), expected.values())
    assert_same_rows(
        collect_records(merge(merged_df, changes_df, "key", ["updated"], order="turn")),
        expected.values(),
    )


def test_row_is_updated_only_when_condition_is_true(spark):
    target_df = make_df(
        spark, SCHEMA, [dict(key=1, updated=5), dict(key=2, updated=5), dict(key=3)]
    )
    changes_df = make_df(
        spark,
        "key int, updated int",
        [dict(key=key, updated=3 * key) for key in (1, 2, 3, 4)],
    )
    merged_df = apply_updates(
        target_df,
        changes_df,
        "key",
        ["updated"],
        only_if=incoming("updated") > col("updated"),
    )
    assert values(merged_df, "key", "updated") == [(1, 5), (2, 6), (3, None)]


def test_recompute_updates_only_given_keys(spark):
    target_df = make_df(spark, SCHEMA, [dict(key=1, updated=5), dict(key=2, updated=5)])
    keys_df = make_df(spark, "key int", [dict(key=key) for key in (2, 2, 9, None)])
    recomputed_df = recompute(
        target_df, {"updated": lit(None), "added": lit(1)}, keys_df, "key"
    )
    assert values(recomputed_df, "key", "updated", "added") == [
        (1, 5, None),
        (2, None, 1),
    ]


def test_select_by_keys_accepts_narrower_key_type(spark):
    keys_df = make_df(spark, "id int", [dict(id=2), dict(id=2), dict(id=None)])
    assert values(select_by_keys(spark.range(5), keys_df, "id"), "id") == [2]


def test_unknown_stage_raises_value_error(spark):
    with pytest.raises(ValueError, match="az_price"):
        record_stamps(
            make_df(spark, "listing_stamps", []),
            make_df(spark, "asin string, az_price timestamp_ntz", []),
        )
