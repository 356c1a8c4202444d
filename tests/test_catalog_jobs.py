from datetime import date
from pathlib import Path

import pytest

from shelfmargin.operators.joins import select_by_keys_with_pushdown
from shelfmargin.plans import catalog, intake, usage
from shelfmargin.sources.responses import ERROR_MALFORMED, ERROR_NO_BODY
from shelfmargin.sources.warehouse import Warehouse
from tests.samples import NOW, ago, item, page, make_response, tree
from tests.tables import make_df, count_scanned_rows


def test_load_search_pages_upserts_catalog_and_quarantines_rejects_idempotently(site):
    category_response = make_response(
        1,
        "search",
        page(item(1, "7", 3), item(2, "07"), item(None), item(4, "x")),
        9,
        category_id="new",
    )
    keyword_response = make_response(
        2, "search", page(item(1, "7", 4), item(1, "7", None)), 8
    )
    site.put(
        retail_items=[
            dict(wm_id=1, fetched=NOW, price=9, path="old", last_matched=NOW),
            dict(wm_id=3, upc="7"),
        ],
        # The last response body is intentionally truncated.
        responses=[
            keyword_response,
            category_response,
            category_response,
            make_response(3, "search", None),
            make_response(4, "search", "{"),
        ],
    )
    for _ in range(2):
        site.run(catalog.load_search_pages)
        assert site.read(
            "retail_items",
            "wm_id",
            "fetched",
            "price",
            "upc",
            "path",
            "last_matched",
            "dup",
        ) == [
            (1, ago(hours=8), None, "000000000007", "new", NOW, True),
            (2, ago(hours=9), 1, "000000000007", "new", None, True),
            (3, None, None, "7", None, None, False),
        ]
        assert site.read("failed_responses", "response_id", "error_code", "body") == [
            (3, ERROR_NO_BODY, None),
            (4, ERROR_MALFORMED, "{"),
        ]
        assert site.read("rejected_items", "position", "reason") == [
            (3, "no_item_id"),
            (4, "upc_not_numeric"),
        ]


def test_sync_taxonomy_renames_and_deactivates_but_static_table_keeps_original_names(
    site,
):
    older_snapshot = make_response(
        2,
        "taxonomy",
        tree(("1_2_3", "Mugs"), ("1_2_6", "Pan"), ("1_2_6", "Pans"), ("1_2_7", "Pots")),
        50,
    )
    newer_snapshot = make_response(
        1, "taxonomy", tree(("1_2_3", "Mugs"), ("1_2_6", "Skillets")), 2
    )
    site.put(
        taxonomy=[
            dict(full_id="1_2_3", subcat_name="Cups", active=False, include=0),
            dict(
                full_id="1_2_4", subcat_name="Gone", active=True, update_uuid="earlier"
            ),
            dict(full_id="1_2_5", subcat_name="By hand", active=True),
        ],
        responses=[newer_snapshot, older_snapshot, make_response(3, "taxonomy", None)],
    )
    for _ in range(2):
        site.run(catalog.sync_taxonomy)
        assert site.read(
            "taxonomy",
            "full_id",
            "subcat_name",
            "active",
            "update_uuid",
            "birthdate",
            "include",
        ) == [
            ("1_2_3", "Mugs", True, "snapshot-1", None, 0),
            ("1_2_4", "Gone", False, "earlier", None, None),
            ("1_2_5", "By hand", True, None, None, None),
            ("1_2_6", "Skillets", True, "snapshot-1", date(2024, 1, 28), None),
            ("1_2_7", "Pots", False, "snapshot-2", date(2024, 1, 28), None),
        ]
        static_active_by_name = dict(
            site.read("taxonomy_static", "subcat_name", "active")
        )
        assert static_active_by_name == {
            "Cups": True,
            "Gone": False,
            "By hand": True,
            "Pans": True,
            "Pots": False,
        }


def test_failed_snapshot_keeps_leaves_active_but_empty_snapshot_deactivates_them(site):
    site.put(taxonomy=[dict(full_id="1_2_3", active=True, update_uuid="earlier")])
    for body, expected_active in ((None, True), ("<categories/>", False)):
        site.put(responses=[make_response(1, "taxonomy", body)])
        site.run(catalog.sync_taxonomy)
        assert site.read("taxonomy", "active") == [expected_active]


def test_crawl_results_are_aggregated_across_batches(site):
    site.put(taxonomy=[dict(full_id="A", num_items=99)])
    batches = (
        [
            make_response(
                1, "search", page(item(1), item(2)), 9, crawl_id="old", category_id="A"
            ),
            make_response(2, "search", None, 3, crawl_id="new", category_id="A"),
        ],
        [
            make_response(
                3, "search", page(item(1)), 2, crawl_id="new", category_id="A"
            ),
            make_response(4, "search", page(item(1)), 2, crawl_id="keyword"),
        ],
    )
    for batch in (*batches, batches[1]):
        site.put(responses=batch)
        site.run(catalog.record_crawls)
    assert site.read("taxonomy", "success", "last_searched", "num_items") == [
        (ERROR_NO_BODY, ago(hours=9), 2)
    ]
    assert site.read("crawl_usage", "bucket", "num_queries") == [
        (ago(hours=9), 1),
        (ago(hours=2), 2),
    ]


def test_late_arriving_crawl_does_not_overwrite_newer_results(site):
    site.put(taxonomy=[dict(full_id="A")])
    for response_id, hours_ago in enumerate((1, 9)):
        search_page = page(*map(item, range(hours_ago)))
        site.put(
            responses=[
                make_response(
                    response_id,
                    "search",
                    search_page,
                    hours_ago,
                    crawl_id=f"c{response_id}",
                    category_id="A",
                )
            ]
        )
        site.run(catalog.record_crawls)
    assert site.read("taxonomy", "last_searched", "num_items") == [(ago(hours=1), 1)]


@pytest.mark.parametrize(
    "max_sought_keys, expected_rows", [(5000, [100, 100]), (5, [100, 1000])]
)
def test_crawl_id_pushdown_skips_unrelated_batches_when_within_key_limit(
    spark, site, monkeypatch, max_sought_keys, expected_rows
):
    monkeypatch.setattr("shelfmargin.operators.joins.MAX_SOUGHT_KEYS", max_sought_keys)

    def make_attempts_df(response_ids: range):
        return make_df(
            spark,
            "crawl_attempts",
            [dict(response_id=n, crawl_id=f"c{n * 7919 % 1009}") for n in response_ids],
        )

    for batch_ids, expected_scanned_rows in zip(
        (range(100), range(100, 1000)), expected_rows
    ):
        site.run(
            Warehouse.append, "crawl_attempts", make_attempts_df(batch_ids).coalesce(1)
        )
        matched_df = select_by_keys_with_pushdown(
            site.warehouse().read("crawl_attempts"),
            make_attempts_df(range(50)),
            "crawl_id",
        )
        assert sorted(row.response_id for row in matched_df.collect()) == list(
            range(50)
        )
        assert count_scanned_rows(matched_df) == expected_scanned_rows


@pytest.mark.parametrize("max_sought_keys", [5000, 5])
def test_rows_scanned_per_batch_stay_constant_when_crawl_history_grows_tenfold(
    spark, site, monkeypatch, max_sought_keys
):
    monkeypatch.setattr("shelfmargin.operators.joins.MAX_SOUGHT_KEYS", max_sought_keys)

    def make_search_responses(days: range) -> list[dict]:
        day_id_pairs = [(day, 40 * day + n) for day in days for n in range(40)]
        return [
            make_response(n, "search", None, 24 * (30 - day), crawl_id=f"c{n // 2:04}")
            for day, n in day_id_pairs
        ]

    # Twenty new crawls, plus one that continues from the first day.
    batch_df = make_df(
        spark,
        "responses",
        [
            *make_search_responses(range(25, 26)),
            make_response(-1, "search", None, crawl_id="c0003"),
        ],
    )
    scanned_row_counts = []
    for days in (range(1), range(1, 10)):
        site.put(responses=make_search_responses(days))
        site.run(catalog.record_crawls)
        with site.warehouse() as warehouse:
            crawl_days_df = select_by_keys_with_pushdown(
                warehouse.read("crawl_days"), batch_df, "crawl_id"
            )
            earlier_attempts_df = catalog.read_earlier_attempts(warehouse, batch_df)
            assert len(crawl_days_df.collect()) == 1 and sorted(
                row.response_id for row in earlier_attempts_df.collect()
            ) == [6, 7]
            scanned_row_counts.append(
                (
                    count_scanned_rows(crawl_days_df),
                    count_scanned_rows(earlier_attempts_df),
                )
            )
    assert scanned_row_counts[0] == scanned_row_counts[1]


def test_response_archive_is_deduplicated_and_partitioned_by_kind_and_outcome(site):
    error_response = make_response(2, "search", '{"errors": [{"code": "04/3"}]}')
    responses = [
        make_response(1, "report", "sku"),
        error_response,
        error_response,
        make_response(3, "match", None),
    ]
    for batch_size in (3, 4, 4):
        site.put(responses=responses[:batch_size])
        site.run(intake.archive_responses)
    assert site.read("response_archive", "response_id", "kind", "outcome", "body") == [
        (1, "report", "ok", "sku"),
        (2, "search", "04/3", error_response["body"]),
        (3, "match", "failed", None),
    ]
    assert (
        len(
            list(Path(site.target).glob("response_archive/*/kind=match/outcome=failed"))
        )
        == 1
    )


def test_api_calls_are_counted_once_across_batches_and_retries(site):
    def make_api_calls(*entries):
        return [
            dict(
                call_id=2 * call_id + n,
                ts=ago(minutes=minutes),
                call_type=call_type,
                num_queries=num_queries,
            )
            for call_id, minutes, num_queries in entries
            for n, call_type in enumerate(["search", "fees"])
        ]

    second_batch = make_api_calls((1, 5, 2), (2, 4.5, 3), (3, 5.5, None))
    for batch in (make_api_calls((1, 5, 2), (1, 5, 2)), second_batch, second_batch):
        site.put(api_calls=batch)
        with site.warehouse() as warehouse:
            usage.log_search_usage(warehouse)
            usage.log_marketplace_usage(warehouse)
    assert site.read("usage", "bucket", "num_queries") == [
        (ago(minutes=10), 0),
        (ago(minutes=5), 5),
    ]
    usage_by_type = site.read("usage_by_type", "bucket", "fees_calls", "match_calls")
    assert usage_by_type == [(ago(minutes=6), 0, None), (ago(minutes=5), 5, None)]
