"""Expected columns, in order, of each query that is compared with a row-by-row reference implementation."""

EXPECTED_COLUMNS = {
    "add_items": "asin az_name wm_id wm_price comp_price lowest_fba lowest_merch my_price fees_est net dept salesrank",
    "archive_responses": "kind outcome num_responses body_bytes first_fetched last_fetched",
    "attach_source": "response_id result_pos product_pos asin route wm_id upc wm_name wm_price wm_instock free_ship",
    "best_buys_by_department": "asin dept position wm_price my_price net salesrank",
    "buy_box_refresh": "asin comp_price trade_in ranks az_comp_price",
    "candidate_attributes": (
        "unique_id upc asin title model part_number item_part_number brand manufacturer label publisher "
        "package_quantity number_of_items var_parent var_children ranks"
    ),
    "catalog_crawl_load": (
        "wm_id fetched name price upc model brand in_stock avail_online free_ship clearance path last_matched dup"
    ),
    "classify_responses": "response_id kind error_code total_results",
    "competitive_prices": "response_id position fetched asin comp_price trade_in ranks",
    "crawl_outcomes": "crawl_id category_id query finished successes failures billable_calls status total",
    "discovery_cycle": (
        "asin wm_id wm_price wm_instock free_ship comp_price lowest_fba lowest_merch my_price fees_est net dept "
        "salesrank"
    ),
    "hold_ambiguous_matches": "unique_id wm_id asin upc wm_name wm_price wm_model wm_brand title verdict",
    "inventory_supply": "response_id position fetched sku fnsku processing available",
    "keyed_change_feed": "table_name row_key response_id version action changed",
    "keyword_page_plan": "query start_index crawl_id total_results landed",
    "ledger_cycle": (
        "purchase_id sku bought received cancelled labeled packed lost pack_date notes expire discontinue non_joliet "
        "sku_enroute sku_stock"
    ),
    "lowest_offer_refresh": "asin lowest_fba lowest_merch az_lowest_offer",
    "lowest_offers": "response_id position fetched asin lowest_fba lowest_merch",
    "match_listings": "asin az_name az_brand wm_id wm_name upc wm_price wm_instock free_ship var_parent ranks",
    "match_product_rows": "response_id result_pos product_pos requested_id asin title brand var_parent ranks route",
    "mirror_taxonomy": "full_id dept_id dept_name cat_id cat_name subcat_id subcat_name active",
    "offer_rows": "response_id position fetched offer_pos asin channel landed_price",
    "pack_size_agreement": "wm_id num_candidates num_agreeing sole_asin",
    "pack_sizes": "unique_id wm_pack az_pack wm_missing az_missing",
    "profitable_spells": "asin started ended moments min_net max_net",
    "promote_confirmed_matches": (
        "unique_id asin wm_id outcome az_name az_brand var_parent ranks wm_name upc wm_price wm_instock free_ship"
    ),
    "reconcile_reports": "request_id report_type status report_id ready",
    "record_crawl_status": "full_id success last_searched num_items",
    "refresh_inventory": (
        "sku asin enroute stock fnsku processing available wm_price wm_instock comp_price lowest_fba lowest_merch "
        "my_price fees_est net salesrank"
    ),
    "refresh_shortlist": (
        "asin wm_price comp_price lowest_fba lowest_merch my_price fees_est salesrank net_before net kept"
    ),
    "search_item_rows": "response_id position fetched wm_id name price upc reject_reason",
    "sku_sales_metrics": "sku units_sold monthly_sales days_left unit_profit competition",
    "source_price_changes": "wm_id fetched previous_fetched old_price new_price price_change",
    "stream_catalog": (
        "wm_id fetched name price upc model brand in_stock avail_online free_ship clearance path last_matched dup"
    ),
    "stream_listing_profit": "asin comp_price lowest_fba lowest_merch my_price fees_est net",
    "supply_refresh": "sku fnsku processing available",
    "taxonomy_leaves": "response_id fetched full_id dept_id dept_name cat_id cat_name subcat_id subcat_name",
    "taxonomy_sync": (
        "full_id dept_id dept_name cat_id cat_name subcat_id subcat_name active birthdate include first_name"
    ),
    "variation_families": "asin family_id family_size",
}
