"""Keys and schemas for every table that a job reads before writing it. Schemas are never inferred from files.

``wm_id`` is the retailer's item ID, ``upc`` its barcode, ``asin`` a marketplace listing ID and ``sku`` the
reseller's own stock ID. Columns prefixed with ``wm_`` come from the retailer and those prefixed with
``az_`` from the marketplace. A declared column that is missing from a file is read as null.
"""

from dataclasses import dataclass

MONEY = "decimal(12,2)"
RANKS = "array<struct<category_id: string, rank: bigint>>"
LOTS = "array<struct<date: date, qty: bigint>>"
# Lineage of a value: its source response and position. The greater struct marks the more recent value.
SEEN = "struct<fetched: timestamp_ntz, response_id: bigint, position: int>"
# The source crawl of a value, ordered the same way.
CRAWL = "struct<finished: timestamp_ntz, crawl_id: string>"

STAGES = ("wm_data", "match_to_az", "az_comp_price", "az_lowest_offer", "az_fees")
HANDLING_FLAGS = (
    "fragile",
    "polybag",
    "expire",
    "ingredients",
    "discontinue",
    "edit",
    "non_joliet",
)


@dataclass(frozen=True)
class Table:
    key: tuple[str, ...]
    columns: str
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None
    # A column used for point lookups during loads, written with Parquet Bloom filters.
    searched_by: str | None = None
    # Whether the table is bucketed by key, so that an update rewrites only the affected buckets.
    bucketed: bool = False
    # The source table that this one aggregates. Overwriting the source invalidates this table.
    summary_of: str | None = None
    # Whether appended directories are compacted. Not worth the cost for a large log that no load reads.
    folded: bool = True


def _daily_log_table(
    key: tuple[str, ...], columns: str, time_column: str, searched_by: str | None = None
) -> Table:
    """Define a log table partitioned by the ``day`` of ``time_column``, so a load reads only the days in its batch."""
    return Table(key, f"{columns}, day date", ("day",), time_column, searched_by)


# Read-only tables landed by upstream systems. Rows with the same key are exact duplicates.
INPUT_TABLES = {
    "responses": Table(
        ("response_id",),
        """response_id bigint, kind string, format string, fetched timestamp_ntz, crawl_id string,
        category_id string, query string, id_type string, requested_keys array<string>,
        wm_ids array<bigint>, body string""",
    ),
    "sheet_rows": Table(
        ("row_id",),
        "row_id bigint, upload_id bigint, sheet string, cells array<string>",
    ),
    "stamp_events": Table(
        ("event_id",), "event_id bigint, asin string, stage string, ts timestamp_ntz"
    ),
    "api_calls": Table(
        ("call_id",),
        "call_id bigint, ts timestamp_ntz, call_type string, num_queries bigint",
    ),
}

_CATEGORY_SCHEMA = """full_id string, dept_id bigint, dept_name string, cat_id bigint, cat_name string,
    subcat_id bigint, subcat_name string, active boolean"""
_STAGE_TIMESTAMPS_SCHEMA = "asin string, " + ", ".join(
    f"{stage} timestamp_ntz" for stage in STAGES
)

# Tables maintained by the jobs. Each is unique by key and empty until first written.
STORED_TABLES = {
    "retail_items": Table(
        ("wm_id",),
        f"""wm_id bigint, fetched timestamp_ntz, name string, price {MONEY}, upc string, model string,
        brand string, in_stock string, avail_online boolean, free_ship string, clearance boolean,
        path string, last_matched timestamp_ntz, dup boolean, item_seen {SEEN}, path_seen {SEEN}""",
        bucketed=True,
    ),
    "barcode_holders": Table(
        ("upc",),
        "upc string, holders bigint, holder_ids bigint",
        bucketed=True,
        summary_of="retail_items",
    ),
    "listings": Table(
        ("asin",),
        f"""asin string, az_name string, wm_id bigint, wm_name string, wm_price {MONEY}, upc string,
        az_brand string, wm_instock boolean, free_ship boolean, ranks {RANKS}, var_parent string,
        comp_price {MONEY}, trade_in {MONEY}, lowest_fba {MONEY}, lowest_merch {MONEY}, my_price {MONEY},
        fees_est {MONEY}, net {MONEY}, dept string, salesrank double,
        match_seen {SEEN}, buy_box_seen {SEEN}, offers_seen {SEEN}, fees_seen {SEEN}""",
        bucketed=True,
    ),
    "candidates": Table(
        ("unique_id",),
        f"""unique_id string, upc string, wm_id bigint, wm_name string, wm_price {MONEY}, wm_model string,
        wm_brand string, asin string, item_attribs string, relationships string, sales_ranks string,
        verdict boolean, match_seen {SEEN}""",
        bucketed=True,
    ),
    "listing_stamps": Table(("asin",), _STAGE_TIMESTAMPS_SCHEMA, bucketed=True),
    "purchases": Table(
        ("purchase_id",),
        f"""purchase_id string, sku string, asin string, wm_id bigint, wm_name string, az_name string,
        omit_from_skus boolean, bought bigint, received bigint, cancelled bigint, packed bigint,
        returned bigint, lost bigint, diff_channel bigint, labeled bigint, pack_date date, notes string,
        expire {LOTS}, edited_by_row bigint""",
        bucketed=True,
    ),
    "sku_totals": Table(
        ("sku",),
        "sku string, enroute bigint, stock bigint",
        bucketed=True,
        summary_of="purchases",
    ),
    "skus": Table(
        ("sku",),
        f"""sku string, asin string, wm_id bigint, wm_name string, az_name string, my_name string,
        fnsku string, processing bigint, available bigint,
        {", ".join(f"{flag} boolean" for flag in HANDLING_FLAGS)}, notes string,
        enroute bigint, stock bigint, registered_by_purchase string""",
        bucketed=True,
    ),
    "taxonomy": Table(
        ("full_id",),
        f"""{_CATEGORY_SCHEMA}, update_uuid string, birthdate date, include int, success string,
        last_searched timestamp_ntz, num_items bigint,
        names_seen {SEEN}, active_seen {SEEN}, status_from {CRAWL}, total_from {CRAWL}""",
    ),
    "taxonomy_static": Table(("full_id",), _CATEGORY_SCHEMA),
    "departments": Table(
        ("category_id",), "category_id string, dept_name string, num_products bigint"
    ),
    "department_sizes": Table(("dept_name",), "dept_name string, num_products bigint"),
    "review_notes": Table(
        ("asin",), "asin string, notes string, row_id bigint", bucketed=True
    ),
    "restricted_brands": Table(("brand",), "brand string, checked_date date"),
    "usage": Table(("bucket",), "bucket timestamp_ntz, num_queries bigint"),
    "usage_by_type": Table(
        ("bucket",),
        """bucket timestamp_ntz, match_calls bigint, buy_box_calls bigint, offers_calls bigint,
        fees_calls bigint, supply_calls bigint""",
    ),
    "crawl_usage": Table(("bucket",), "bucket timestamp_ntz, num_queries bigint"),
    "open_work": Table(
        ("work_list", "work_key"),
        "work_list string, work_key string, last_done timestamp_ntz, due_since timestamp_ntz",
    ),
    "live_usage": Table(
        ("bucket",), "bucket timestamp_ntz, num_queries bigint, entries bigint"
    ),
    "fee_readiness": Table(
        ("asin",), f"{_STAGE_TIMESTAMPS_SCHEMA}, ready boolean", bucketed=True
    ),
    "row_versions": Table(
        ("row_name",), "row_name string, version bigint", bucketed=True
    ),
}

# Append-only logs of processed records, and of rejected records with their rejection reasons.
LOG_TABLES = {
    "response_archive": Table(
        ("response_id",),
        INPUT_TABLES["responses"].columns + ", outcome string",
        ("kind", "outcome"),
        folded=False,
    ),
    "archived_ids": _daily_log_table(("response_id",), "response_id bigint", "fetched"),
    "crawl_attempts": _daily_log_table(
        ("response_id",),
        """response_id bigint, fetched timestamp_ntz, crawl_id string, category_id string, query string,
        error_code string, total_results bigint""",
        "fetched",
        searched_by="crawl_id",
    ),
    "crawl_days": Table(
        ("crawl_id", "day"), "crawl_id string, day date", searched_by="crawl_id"
    ),
    "fed_responses": _daily_log_table(
        ("response_id",), "response_id bigint", "fetched"
    ),
    "change_feed": _daily_log_table(
        ("table_name", "row_key", "response_id"),
        """table_name string, row_key string, response_id bigint, fetched timestamp_ntz, version bigint,
        action string, columns array<struct<name: string, old_value: string, new_value: string>>""",
        "fetched",
    ),
    "counted_calls": _daily_log_table(("call_id",), "call_id bigint", "ts"),
    "streamed_calls": _daily_log_table(("call_id",), "call_id bigint", "ts"),
    "sheet_outcomes": Table(
        ("row_id",), "row_id bigint, sheet string, fingerprint bigint, outcome string"
    ),
    "asin_changes": Table(
        ("row_id", "table_name", "row_key"),
        "row_id bigint, table_name string, row_key string, old_asin string, new_asin string, notes string",
    ),
    "discovery_passes": Table(
        ("as_of", "work_list"),
        """as_of timestamp_ntz, work_list string, answered bigint, open_before bigint, worked_off bigint,
        newly_due bigint, open_after bigint""",
    ),
    "failed_responses": _daily_log_table(
        ("response_id",),
        "response_id bigint, kind string, fetched timestamp_ntz, error_code string, body string",
        "fetched",
    ),
    "rejected_items": _daily_log_table(
        ("response_id", "position"),
        "response_id bigint, position int, wm_id bigint, sent_upc string, reason string",
        "fetched",
    ),
    "sourceless_matches": _daily_log_table(
        ("response_id", "result_pos", "product_pos"),
        "response_id bigint, result_pos int, product_pos int, requested_id string, asin string",
        "fetched",
    ),
    "rejected_events": _daily_log_table(
        ("event_id",), INPUT_TABLES["stamp_events"].columns + ", reason string", "ts"
    ),
    "rejected_sheet_rows": Table(
        ("row_id",), INPUT_TABLES["sheet_rows"].columns + ", reason string"
    ),
}

TABLES = INPUT_TABLES | STORED_TABLES | LOG_TABLES
