import random
from collections import defaultdict
from itertools import pairwise

from shelfmargin.operators.families import variation_families
from shelfmargin.operators.graph import connected_components
from shelfmargin.operators.renames import follow_rename_chains
from tests.samples import xml
from tests.tables import assert_same_rows, make_df, collect_records, values


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [*pairwise(range(1000)), *((1000, leaf) for leaf in range(1001, 1500))]
    edges += [tuple(rng.sample(range(2000, 3000), 2)) for _ in range(600)]
    expected = {}
    for a, b in edges:
        merged_component = expected.get(a, frozenset([a])) | expected.get(
            b, frozenset([b])
        )
        expected |= dict.fromkeys(merged_component, merged_component)

    nodes_by_component = defaultdict(list)
    edges_df = make_df(
        spark,
        "a int, b int",
        [dict(a=a, b=b) for a, b in [*edges, *edges[:9], (5, 5), (7, None)]],
    )
    for node, component in values(connected_components(edges_df), "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, set(expected.values()))
    )


def test_variation_families_ignore_self_loops_empty_parents_and_malformed_xml(spark):
    parent_by_asin = {"A": "A", "B": "", "C": "D", "D": "C", "E": None}
    child_xml = xml(
        "Relationships/VariationChild/Identifiers/MarketplaceASIN/ASIN", "D"
    )
    listings_df = make_df(
        spark,
        "listings",
        [dict(asin=asin, var_parent=parent) for asin, parent in parent_by_asin.items()],
    )
    # The second XML document is intentionally truncated.
    candidates_df = make_df(
        spark,
        "candidates",
        [
            dict(asin="F", relationships=child_xml),
            dict(asin="G", relationships=child_xml[:-3]),
        ],
    )
    assert values(
        variation_families(listings_df, candidates_df),
        "asin",
        "family_id",
        "family_size",
    ) == [(asin, "C", 3) if asin in "CDF" else (asin, asin, 1) for asin in "ABCDEFG"]


def test_rename_chain_resolution_matches_sequential_renames(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    asins = [None, *"H" * 20, *(f"A{n}" for n in range(40))]
    renames = [
        dict(row_id=3 * n, old_asin=rng.choice(asins), new_asin=rng.choice(asins))
        for n in range(900)
    ]
    skus = [
        dict(sku=f"S{n}", asin=asin) for n, asin in enumerate([*asins, "never renamed"])
    ]

    expected = [
        dict(
            sku=s["sku"],
            first_asin=s["asin"],
            final_asin=s["asin"],
            renames=0,
            last_row_id=None,
        )
        for s in skus
    ]
    for row_id, old_asin, new_asin in (rename.values() for rename in renames):
        for sku in expected:
            if (
                old_asin
                and new_asin
                and old_asin != new_asin
                and sku["final_asin"] == old_asin
            ):
                sku.update(
                    final_asin=new_asin, renames=sku["renames"] + 1, last_row_id=row_id
                )

    renames_df = make_df(
        spark, "row_id bigint, old_asin string, new_asin string", renames
    )
    assert_same_rows(
        collect_records(follow_rename_chains(make_df(spark, "skus", skus), renames_df)),
        expected,
    )
