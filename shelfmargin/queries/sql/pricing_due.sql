-- The stale price stages of sellable listings.
WITH stages AS (
    SELECT *, 'az_comp_price' AS stage, az_comp_price AS last_done FROM listing_stamps
    UNION ALL
    SELECT *, 'az_lowest_offer' AS stage, az_lowest_offer AS last_done FROM listing_stamps
)
SELECT asin, stage, last_done
FROM listings l JOIN retail_items USING (wm_id) JOIN stages USING (asin)
WHERE wm_instock AND l.free_ship AND fetched > TIMESTAMP '2024-01-31' - INTERVAL 96 HOUR
    AND (last_done IS NULL OR last_done < TIMESTAMP '2024-01-31' - INTERVAL 42 HOUR)
