"""Queries for matching items to listings and resolving ambiguous matches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.functions.products import ATTRIBUTES
from shelfmargin.operators import candidates, families, matching
from shelfmargin.plans import learning
from shelfmargin.plans import listings as jobs
from shelfmargin.queries._trial import AS_OF, run_trial
from shelfmargin.sources.marketplace import extract_matched_products
from shelfmargin.sources.responses import decode, deduplicate_responses
from shelfmargin.sources.warehouse import read_table, read_tables

_PRODUCT_KEY = ("response_id", "result_pos", "product_pos")


def match_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product in the match responses, routed as accepted or ambiguous."""
    products = _get_routed_products(spark, folder)
    return products.select(
        *_PRODUCT_KEY,
        "requested_id",
        "asin",
        "title",
        "brand",
        "var_parent",
        "ranks",
        "route"
    )


def attach_source(spark: SparkSession, folder: str) -> DataFrame:
    """Join each matched product to its source catalogue item."""
    joined = matching.attach_source(
        _get_routed_products(spark, folder), read_table(spark, folder, "retail_items")
    )
    return joined.select(
        *_PRODUCT_KEY,
        "asin",
        "route",
        "wm_id",
        "upc",
        "wm_name",
        "wm_price",
        "wm_instock",
        "free_ship"
    )


def match_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings after upserting all unambiguous matches."""
    listings = run_trial(spark, folder, jobs.match_listings).read("listings")
    return listings.select(
        "asin",
        "az_name",
        "az_brand",
        "wm_id",
        "wm_name",
        "upc",
        *matching.REFRESHED_BY_MATCH
    )


def hold_ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidates after upserting the products of every barcode that matched multiple listings."""
    updated_candidates = run_trial(spark, folder, jobs.hold_ambiguous_matches).read(
        "candidates"
    )
    return candidates.candidate_attributes(updated_candidates).select(
        "unique_id",
        "wm_id",
        "asin",
        "upc",
        "wm_name",
        "wm_price",
        "wm_model",
        "wm_brand",
        "title",
        "verdict",
    )


def promote_confirmed_matches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each confirmed candidate as a listing, with its insert status or the reason it was skipped."""
    return run_trial(spark, folder, jobs.promote_confirmed_matches, as_of).read(
        "promoted_matches"
    )


def candidate_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each candidate's stored XML into attributes, variation relationships and sales ranks."""
    parsed = candidates.candidate_attributes(read_table(spark, folder, "candidates"))
    return parsed.select(
        "unique_id", "upc", "asin", *ATTRIBUTES, "var_parent", "var_children", "ranks"
    )


def pack_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the multipack quantity from each candidate's retailer and marketplace titles."""
    return _get_candidates_with_pack_sizes(spark, folder).select(
        "unique_id", "wm_pack", "az_pack", "wm_missing", "az_missing"
    )


def pack_size_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each item's candidates to those matching the retailer's pack size."""
    return candidates.pack_size_agreement(
        _get_candidates_with_pack_sizes(spark, folder)
    )


def learn_true_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's predicted match probability, flagging the one selected for each item."""
    scores = run_trial(spark, folder, learning.learn_true_match).read(
        "candidate_scores"
    )
    return scores.select("unique_id", "wm_id", "asin", "held_out", "score", "chosen")


def variation_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ASIN's product family: its connected component in the graph of variation links."""
    return families.variation_families(
        *read_tables(spark, folder, "listings", "candidates")
    )


def _get_routed_products(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode(read_table(spark, folder, "responses"), "match", details=False)
    return matching.route_matches(
        extract_matched_products(deduplicate_responses(decoded))
    )


def _get_candidates_with_pack_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return candidates.pack_sizes(
        candidates.candidate_attributes(read_table(spark, folder, "candidates"))
    )
