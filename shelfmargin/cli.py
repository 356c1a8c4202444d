"""Run a job or a stream against a source and a target folder, or look at the result of a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from shelfmargin.plans import (
    catalog,
    changes,
    discovery,
    exports,
    hourly,
    intake,
    inventory,
    learning,
    listings,
    refreshes,
    uploads,
    usage,
)
from shelfmargin.queries import all_queries
from shelfmargin.session import build_session
from shelfmargin.sources import sheets
from shelfmargin.sources.csv_sheets import read_upload
from shelfmargin.sources.tables import create_keys_df
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming import aggregates, merges
from shelfmargin.streaming.discovery import continuous_discovery, discovery_pass
from shelfmargin.streaming.landing import Feed

WORKFLOWS = (
    discovery.discovery_cycle,
    hourly.replay_discovery,
    refreshes.refresh_shortlist,
    refreshes.add_items,
    refreshes.refresh_inventory,
)
JOBS = (
    intake.archive_responses,
    intake.compact_table,
    catalog.sync_taxonomy,
    catalog.load_search_pages,
    catalog.load_lookups,
    catalog.record_crawls,
    catalog.purge_bad_upcs,
    catalog.flag_duplicate_upcs,
    listings.match_listings,
    listings.hold_ambiguous_matches,
    listings.promote_confirmed_matches,
    listings.refresh_quotes,
    changes.keyed_change_feed,
    listings.transfer_source_fields,
    listings.set_target_prices,
    listings.compute_net_profit,
    listings.compute_sales_ranks,
    listings.record_stamp_events,
    listings.stamp_source_freshness,
    uploads.ledger_cycle,
    inventory.update_skus,
    inventory.refresh_supply,
    usage.log_search_usage,
    usage.log_marketplace_usage,
    learning.learn_fee_estimates,
    learning.learn_true_match,
    exports.export_shortlist,
    exports.export_owned_products,
    exports.export_enroute_purchases,
    exports.export_in_stock_purchases,
    exports.export_retired_skus,
    exports.audit_stock_reports,
    exports.audit_stored_tables,
    exports.export_sheet,
    exports.copy_table,
)
# Maps each import job to the sheet it loads.
IMPORTS = {
    uploads.import_purchases: sheets.PURCHASED,
    uploads.apply_receipts: sheets.RECEIPTS,
    uploads.apply_packing: sheets.PACKING,
    uploads.apply_flag_edits: sheets.FLAGS,
    uploads.import_expiry_lots: sheets.EXPIRY,
    uploads.import_review_notes: sheets.REVIEW_NOTES,
    uploads.import_restricted_brands: sheets.BRANDS,
    uploads.import_department_totals: sheets.DEPARTMENT_SIZES,
    uploads.import_taxonomy_edits: sheets.CRAWL_CHOICES,
    inventory.rekey_asins: sheets.RENAMES,
}
DISCOVERY_JOBS = (continuous_discovery, discovery_pass)
STREAMS = (
    merges.stream_catalog,
    merges.stream_listing_profit,
    merges.stream_change_feed,
    aggregates.stream_usage,
    aggregates.stream_fee_readiness,
)

# Each subcommand exposes only the options that match a parameter of its function.
_OPTIONS = {
    "as_of": dict(
        type=datetime.fromisoformat, required=True, help="the time to treat as now"
    ),
    "asins": dict(nargs="+", help="change only these listings"),
    "item_ids": dict(nargs="+", type=int, help="work only on these retailer items"),
    "min_net": dict(
        type=Decimal, help="the profit per unit that a listing must exceed"
    ),
    "max_salesrank": dict(
        type=float,
        help="the best-selling share of its department that a listing must be in",
    ),
    "table": dict(required=True, help="the table to read"),
    "copy": dict(required=True, help="the name of the new table"),
    "columns": dict(nargs="+", required=True, help="the columns, in order"),
    "key": dict(help="the key of the new table"),
    "where": dict(help="a SQL condition on the rows"),
    "report_files": dict(
        help="a downloaded report, or a folder of them, to read instead of the landed ones"
    ),
    "box_markup": dict(
        type=Decimal, help="the factor on merchant offers where a listing has a buy box"
    ),
    "no_box_markup": dict(
        type=Decimal, help="the factor on merchant offers where it has none"
    ),
}
_KEY_LIST_COLUMNS = {"asins": ("asin", "string"), "item_ids": ("wm_id", "bigint")}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("shelfmargin").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    time_options = {
        name: timestamp
        for name in ("as_of", "since")
        if (timestamp := getattr(args, name))
    }
    result_df = all_queries()[args.name](spark, args.folder, **time_options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch or streaming job, then print each table's current location."""
    options = {
        name: (
            create_keys_df(spark, value, *_KEY_LIST_COLUMNS[name])
            if name in _KEY_LIST_COLUMNS
            else value
        )
        for name, value in vars(args).items()
        if name in _OPTIONS and value is not None
    }
    if args.function in STREAMS:
        feed = Feed(
            spark,
            args.landing,
            args.source,
            args.target,
            None if args.catch_up else args.every,
            args.max_files,
        )
        args.function(feed, **options).awaitTermination()
    elif args.function in DISCOVERY_JOBS:
        args.function(
            Feed(
                spark, args.landing, args.source, args.target, max_files=args.max_files
            ),
            **options,
        )
    elif args.function in WORKFLOWS:
        args.function(spark, args.source, args.target, **options)
    else:
        inputs = {}
        if getattr(args, "csv", None):
            path, first_row_id = args.csv
            inputs["sheet_rows"] = read_upload(
                spark, path, IMPORTS[args.function], int(first_row_id)
            )
        with Warehouse(spark, args.source, args.target, inputs) as warehouse:
            args.function(warehouse, **options)
    for name, locations in sorted(
        Warehouse(spark, args.source, args.target).locations().items()
    ):
        print(name, *locations, sep="\t")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmargin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    query = subparsers.add_parser(
        "query", help="Show or save the result of any query, changing no table."
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "folder", help="a source folder, or a target folder for its current tables"
    )
    query.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time to treat as now, if the query has one",
    )
    query.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="the start of the refresh, if the query has one",
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    for function in (*WORKFLOWS, *JOBS, *IMPORTS, *DISCOVERY_JOBS, *STREAMS):
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        _add_arguments(command, function)
    return parser


def _add_arguments(command: argparse.ArgumentParser, function: Callable) -> None:
    command.set_defaults(run=_run_job, function=function)
    command.add_argument(
        "--source",
        required=True,
        help="folder of the landed input and the tables to start from",
    )
    command.add_argument(
        "--target", required=True, help="folder that receives the tables"
    )
    for name in inspect.signature(function).parameters:
        if name in _OPTIONS:
            command.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    if function in IMPORTS:
        command.add_argument(
            "--csv",
            nargs=2,
            metavar=("PATH", "FIRST_ROW_ID"),
            help="apply this file instead of the landed sheet rows",
        )
    if function in (*DISCOVERY_JOBS, *STREAMS):
        command.add_argument(
            "--landing", required=True, help="folder in which new Parquet files appear"
        )
        command.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )
    if function in STREAMS:
        command.add_argument(
            "--every",
            default="1 minute",
            help="time between batches (default: %(default)s)",
        )
        command.add_argument(
            "--catch-up", action="store_true", help="process what has landed, then stop"
        )
