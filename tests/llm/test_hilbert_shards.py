import itertools
from collections import defaultdict

import numpy as np
import pytest

from shelfmargin.llm.hilbert_shards import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, bag, table

SCHEMA = "doc_id long, lang string, n_chars long, slot string"


def make_skewed_rows() -> list[tuple]:
    """Return rows with some null values, about half of them duplicates of a single row."""
    distinct_rows = [
        (i, ("de", "en", "é", None)[i % 4], i**2 % 997 or None, "stale")
        for i in range(500)
    ]
    return distinct_rows + [(None, "en", 40, "stale")] * 503


@pytest.mark.parametrize(("num_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(num_axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=num_axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("weight", "tolerance"), [(None, 1), ("n_chars", 997)])
def test_shards_are_balanced_contiguous_curve_ranges(spark, weight, tolerance):
    rows = make_skewed_rows()
    sharded_rows = assign_shards(
        table(spark, rows, SCHEMA), ["lang", "n_chars"], 7, weight=weight
    ).collect()
    assert bag([row[:-3] for row in sharded_rows]) == bag(
        [(*row[:3], *CONFLICTING_COLUMN_NAMES) for row in rows]
    )

    sharded_rows.sort(key=lambda row: (row.shard, row.slot))
    assert [row.curve for row in sharded_rows] == sorted(
        row.curve for row in sharded_rows
    )
    shard_weights = defaultdict(list)
    for row in sharded_rows:
        assert row.slot == len(shard_weights[row.shard])
        shard_weights[row.shard].append(row.n_chars or 0 if weight else 1)
    totals = np.array([sum(shard_weights[shard]) for shard in range(7)])
    assert len(shard_weights) == 7 and np.abs(totals - totals.mean()).max() < tolerance


def test_shards_and_slots_match_brute_force(spark):
    def bucket_by_rank(values: list) -> list[int]:
        ranked = sorted(values, key=lambda value: (value is not None, value))
        midranks = {
            value: ranked.index(value) + ranked.count(value) / 2
            for value in set(values) - {None}
        }
        return [int(midranks.get(value, 0) * 256 / len(values)) for value in values]

    ids, langs, sizes, _ = zip(*(rows := make_skewed_rows()))
    curve = hilbert_index(
        np.array([bucket_by_rank(langs), bucket_by_rank(sizes)]), 8
    ).tolist()
    sorted_rows = sorted(
        zip(curve, ids), key=lambda row: (row[0], row[1] is not None, row[1])
    )
    shards = [rank * 7 // len(rows) for rank in range(len(rows))]
    expected = [
        (*row, shard, rank - shards.index(shard))
        for rank, (row, shard) in enumerate(zip(sorted_rows, shards))
    ]
    sharded_df = assign_shards(table(spark, rows, SCHEMA), ["lang", "n_chars"], 7)
    assert bag(sharded_df.select("curve", "doc_id", "shard", "slot")) == bag(expected)


def test_filter_on_either_dimension_can_prune_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(1.3, id % 64) AS x", "lpad(id div 64, 2, '0') AS y"
    )
    shard_stats = write_shards(
        assign_shards(grid_df, ["x", "y"], 16), ["x", "y"], str(tmp_path / "shards")
    ).collect()
    assert [stats.rows for stats in shard_stats] == [256] * 16
    assert sum(stats.low.x <= 1.3**20 <= stats.high.x for stats in shard_stats) == 4
    assert sum(stats.low.y <= "41" <= stats.high.y for stats in shard_stats) == 4


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)] * 2])
def test_fewer_rows_than_shards(spark, rows):
    sharded_df = assign_shards(table(spark, rows, SCHEMA), ["lang", "n_chars"], 24)
    assert bag(sharded_df.select("shard", "slot")) == bag(
        [(0, 0), (12, 0)][: len(rows)]
    )
