-- Every broken reference, stale copy and impossible count among the stored tables.
WITH item_references AS (
    SELECT 'listings' AS table_name, asin AS row_key, wm_id FROM listings
    UNION ALL SELECT 'candidates', unique_id, wm_id FROM candidates
    UNION ALL SELECT 'skus', sku, wm_id FROM skus
    UNION ALL SELECT 'purchases', purchase_id, wm_id FROM purchases
), listing_references AS (
    SELECT 'listing_stamps' AS table_name, asin AS row_key, asin FROM listing_stamps
    UNION ALL SELECT 'skus', sku, asin FROM skus
    UNION ALL SELECT 'purchases', purchase_id, asin FROM purchases
)
SELECT table_name, row_key, 'unknown_item' AS finding
FROM item_references ANTI JOIN retail_items USING (wm_id) WHERE wm_id IS NOT NULL
UNION ALL
SELECT table_name, row_key, 'unknown_listing'
FROM listing_references ANTI JOIN listings USING (asin) WHERE asin IS NOT NULL
UNION ALL
SELECT 'retail_items', wm_id::VARCHAR, 'unknown_category'
FROM retail_items ANTI JOIN taxonomy ON path = full_id WHERE path IS NOT NULL
UNION ALL
SELECT 'listings', asin, 'no_stamps' FROM listings ANTI JOIN listing_stamps USING (asin)
UNION ALL
SELECT 'listings', asin, 'stale_copy' FROM listings l JOIN retail_items i USING (wm_id)
WHERE l.wm_price IS DISTINCT FROM i.price
    OR l.free_ship IS DISTINCT FROM CASE lower(i.free_ship) WHEN 'true' THEN true WHEN 'false' THEN false END
    OR l.wm_instock IS DISTINCT FROM CASE lower(in_stock) WHEN 'available' THEN true WHEN 'not available' THEN false END
UNION ALL
SELECT 'skus', sku, 'item_differs' FROM skus s JOIN listings l USING (asin) WHERE s.wm_id <> l.wm_id
UNION ALL
SELECT 'purchases', purchase_id, 'unregistered_sku'
FROM purchases ANTI JOIN skus USING (sku) WHERE sku IS NOT NULL AND omit_from_skus IS NOT TRUE
UNION ALL
SELECT 'purchases', purchase_id, 'asin_differs' FROM purchases p JOIN skus s USING (sku) WHERE p.asin <> s.asin
UNION ALL
SELECT 'purchases', purchase_id, 'negative_enroute' FROM purchases
WHERE coalesce(bought, 0) < coalesce(received, 0) + coalesce(cancelled, 0)
UNION ALL
SELECT 'purchases', purchase_id, 'negative_stock' FROM purchases
WHERE coalesce(received, 0) < coalesce(list_sum([packed, returned, lost, diff_channel]), 0)
