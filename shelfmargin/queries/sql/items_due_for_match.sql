-- Items with a barcode of their own that were not matched in the last 30 days.
SELECT wm_id, upc, last_matched FROM retail_items
QUALIFY count(upc) OVER (PARTITION BY upc) = 1
    AND (last_matched IS NULL OR last_matched < TIMESTAMP '2024-01-31' - INTERVAL 30 DAY)
