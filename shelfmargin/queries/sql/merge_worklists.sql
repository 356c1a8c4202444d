-- The queue of owned ASINs, topped up with the listings due for a buy-box quote.
WITH queue AS (
    SELECT asin FROM skus WHERE discontinue IS NOT TRUE AND asin IS NOT NULL
)
SELECT asin, 'queue' AS origin FROM queue
UNION ALL
SELECT asin, 'refill' FROM listings l JOIN retail_items USING (wm_id) JOIN listing_stamps USING (asin)
WHERE wm_instock AND l.free_ship AND fetched > TIMESTAMP '2024-01-31' - INTERVAL 96 HOUR
    AND (az_comp_price IS NULL OR az_comp_price < TIMESTAMP '2024-01-31' - INTERVAL 42 HOUR)
    AND asin NOT IN (SELECT asin FROM queue)
