"""Extract facts about items, listings and categories from responses, and build each table's history from them.

A *history* has the table's columns and one row per version of a key, valid from pass ``since`` to pass ``until``.
Streams merge the same facts without keeping intermediate versions, so a late response never overwrites newer data in
either mode. For items and listings, only the latest version is complete. Earlier versions keep only the columns needed
by work lists and matching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from shelfmargin.operators import crawls, matching, taxonomy
from shelfmargin.operators.catalog import stored_seen_sql
from shelfmargin.operators.quotes import QUOTES, requested_times
from shelfmargin.operators.timelines import (
    ORIGIN,
    FactSchema,
    HourRange,
    resolve_facts_by_pass,
    build_timeline,
)
from shelfmargin.schemas import SEEN, STAGES
from shelfmargin.sources.bodies import PRODUCT_DETAIL_PATHS
from shelfmargin.sources.retailer import ITEM_ATTRIBUTES

# Columns that determine when an item or listing is due for a refresh.
TRACKED_ITEM_COLUMNS = ("wm_id", "upc", "fetched", "last_matched")
TRACKED_LISTING_COLUMNS = (
    "asin",
    "wm_id",
    "wm_instock",
    "free_ship",
    "comp_price",
    "lowest_fba",
    "lowest_merch",
    *STAGES,
)

# Stored rows win ties against redelivered responses, because other jobs may have updated them in the meantime.
_STORED_TIEBREAKER = {"tie": str(2**63 - 1)}
_STORED_FIRST_SEEN = {"first_seen": f"cast(null AS {SEEN})"}


def _without_ranks(columns: Sequence[str]) -> list[str]:
    """Exclude ``ranks``, which is a separate fact because both matches and buy-box quotes update it."""
    return [name for name in columns if name != "ranks"]


ITEMS = FactSchema(
    "wm_id",
    {
        "item": ("item_seen", "fetched", *ITEM_ATTRIBUTES),
        "place": ("path_seen", "path"),
        "matched": ("last_matched",),
    },
    {seen: stored_seen_sql(seen) for seen in ("item_seen", "path_seen")}
    | _STORED_TIEBREAKER,
    founding="item",
)
LISTINGS = FactSchema(
    "asin",
    {
        ORIGIN: ("first_seen", *matching.SET_BY_FIRST_MATCH),
        "match": ("match_seen", *_without_ranks(matching.REFRESHED_BY_MATCH)),
        "demand": ("ranks_seen", "ranks"),
        **{
            quote.kind: (f"{quote.kind}_seen", *_without_ranks(quote.columns))
            for quote in QUOTES
        },
    },
    {"ranks_seen": "greatest(match_seen, buy_box_seen)"}
    | _STORED_FIRST_SEEN
    | _STORED_TIEBREAKER,
    founding=ORIGIN,
)
STAMPS = FactSchema(
    "asin", {f"{stage}_stamp": (stage,) for stage in STAGES}, _STORED_TIEBREAKER
)
CATEGORIES = FactSchema(
    "full_id",
    {
        ORIGIN: ("first_seen", "dept_id", "cat_id", "subcat_id", "birthdate"),
        "names": ("names_seen", *taxonomy.NAMES, "update_uuid"),
        "status": ("status_from", "success"),
        "total": ("total_from", "last_searched", "num_items"),
    },
    {"tie": "-1"} | _STORED_FIRST_SEEN,
    founding=ORIGIN,
)


def item_facts(search_results: DataFrame) -> DataFrame:
    """Extract facts from items with clean barcodes. A keyword search yields a null category that sorts as oldest."""
    null_seen = expr(f"cast(struct(null, null, null) AS {SEEN})")
    seen_cols = {
        "item_seen": col("seen"),
        "path_seen": when(isnotnull("path"), col("seen")).otherwise(null_seen),
    }
    return ITEMS.of(search_results.withColumns(seen_cols), "item", "place")


def quote_facts(responses: DataFrame) -> list[DataFrame]:
    quote_dfs = (
        (
            quote,
            quote.read(responses).selectExpr(
                "*", "seen.fetched", f"seen AS {quote.kind}_seen", "seen AS ranks_seen"
            ),
        )
        for quote in QUOTES
    )
    return [
        LISTINGS.of(df, quote.kind, *["demand"] * ("ranks" in quote.columns))
        for quote, df in quote_dfs
    ]


def landed_item_facts(
    search_results: DataFrame, responses: DataFrame
) -> list[DataFrame]:
    """Extract item facts. A match call also starts a new item version, which ``join_items_as_of_match`` requires."""
    calls = matching.match_calls(responses).withColumn("last_matched", col("fetched"))
    return [item_facts(search_results), ITEMS.of(calls, "matched")]


def item_history(hours: HourRange, items: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Build the item history. Items with no new facts pass through unchanged, even if their fact dates are null."""
    seen_cols = ("item_seen", "path_seen")
    stored = ITEMS.of_stored(items.withColumn("given", struct(*seen_cols)))
    timeline = build_timeline(
        hours, ITEMS, [stored], new_facts.withColumn("named", lit(True))
    )
    versions = ITEMS.rows(
        timeline, [*items.columns, "since", "until", "given", "named"]
    )
    history = versions.withColumns(
        {name: expr(f"if(named, {name}, given.{name})") for name in seen_cols}
    )
    return hours.abridged(
        history.drop("given", "named"),
        *TRACKED_ITEM_COLUMNS,
        unless=_may_begin_with_match(hours),
    )


def join_items_as_of_match(
    hours: HourRange, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Join each product to its item's version in ``item_history`` as of the pass in which it was matched.

    Product details are kept only for ambiguous matches, which are held for review.
    """
    details = {
        name: when(col("route") == matching.AMBIGUOUS, col(name))
        for name in PRODUCT_DETAIL_PATHS
    }
    with_pass = products.withColumns({**details, "since": hours.pass_of("fetched")})
    return matching.attach_source(
        with_pass, items.filter(_may_begin_with_match(hours)), at="since"
    )


def landed_listing_facts(accepted: DataFrame, responses: DataFrame) -> list[DataFrame]:
    """Extract listing and stage timestamp facts from matches and quotes."""
    seen_exprs = (
        "match_seen AS first_seen",
        "match_seen AS ranks_seen",
        "seen.fetched AS match_to_az",
    )
    matches = matching.as_listings(accepted).selectExpr(
        "*", "seen.fetched", "seen.product_pos AS tie", *seen_exprs
    )
    return [
        LISTINGS.of(matches, ORIGIN, "match", "demand"),
        *quote_facts(responses),
        STAMPS.of(matches, "match_to_az_stamp"),
        STAMPS.of(
            requested_times(responses), *(f"{quote.stage}_stamp" for quote in QUOTES)
        ),
    ]


def listing_history(
    hours: HourRange, listings: DataFrame, stamps: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Build a combined history of listings and stage timestamps, left as facts because either can exist alone.

    Every version has a ``listed`` flag for the ASIN and the ``TRACKED_LISTING_COLUMNS``.
    """
    timeline = build_timeline(
        hours,
        LISTINGS,
        [LISTINGS.of_stored(listings), STAMPS.of_stored(stamps)],
        new_facts,
    )
    versions = timeline.selectExpr(
        "*", f"isnotnull({ORIGIN}) AS listed", *map(STAMPS.path, STAGES)
    )
    history = versions.selectExpr(
        "*",
        *(
            LISTINGS.path(c)
            for c in TRACKED_LISTING_COLUMNS
            if c not in versions.columns
        ),
    )
    return hours.abridged(history, "listed", *TRACKED_LISTING_COLUMNS)


def category_history(
    hours: HourRange, stored: DataFrame, responses: DataFrame, prior_attempts: DataFrame
) -> DataFrame:
    """Build the category history, with ``active`` as stored. Marked leaves derive it from ``snapshot_validity_intervals``."""
    tiebreaker = "shiftleft(bigint(seen.cat_pos), 32) + seen.subcat_pos AS tie"
    leaves = taxonomy.extract_leaf_observations(responses).selectExpr(
        "*", "names_seen AS first_seen", tiebreaker
    )
    # A crawl's status is recomputed in every pass with a new attempt, and the latest status takes precedence.
    landed = (
        crawls.crawl_attempts(responses)
        .distinct()
        .withColumn("since", hours.pass_of("fetched"))
    )
    attempts = landed.join(prior_attempts, "response_id", "left_anti")
    attempts = attempts.unionByName(prior_attempts.withColumn("since", hours.start))
    passes = landed.select("crawl_id", "since").distinct()
    outcomes = crawls.running_crawl_outcomes(attempts, "since").join(
        passes, passes.columns, "left_semi"
    )
    statuses = crawls.add_category_status(outcomes).withColumns(
        {
            "fetched": expr("since - INTERVAL 1 SECOND"),
            "tie": (col("since") - hours.start).cast("bigint"),
        }
    )
    landed_facts = [
        CATEGORIES.of(leaves, ORIGIN, "names"),
        CATEGORIES.of(statuses, "status", "total"),
    ]
    timeline = build_timeline(
        hours,
        CATEGORIES,
        [CATEGORIES.of_stored(stored)],
        resolve_facts_by_pass(hours, CATEGORIES, landed_facts),
    )
    return CATEGORIES.rows(timeline, [*stored.columns, "since", "until"])


def snapshot_validity_intervals(
    hours: HourRange, stored: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the interval during which each taxonomy snapshot, identified by ``active_seen``, was the latest.

    ``active_seen`` is null before the first snapshot. There is at most one row per hour.
    """
    initial = stored.select(
        hours.start.alias("since"), F.max("active_seen").alias("active_seen")
    )
    landed = taxonomy.snapshots(responses).select(
        hours.pass_of("active_seen.fetched"), "active_seen"
    )
    window = Window.orderBy("since")
    by_pass = initial.union(landed).groupBy("since")
    latest = by_pass.agg(F.max("active_seen").alias("active_seen")).withColumns(
        {
            "active_seen": F.max("active_seen").over(window),
            "until": coalesce(lead("since").over(window), hours.end),
        }
    )
    return latest.groupBy("active_seen").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )


def _may_begin_with_match(hours: HourRange) -> Column:
    """Check if a version may start with a match, which sets ``last_matched`` in its pass unless a later one is stored."""
    return isnotnull("last_matched") & (hours.pass_of("last_matched") >= col("since"))
