-- The stamps after giving each listing its item's fetch time.
WITH times AS (
    SELECT asin, date_trunc('second', fetched) AS fetched
    FROM listings JOIN retail_items USING (wm_id) WHERE fetched IS NOT NULL
)
SELECT asin, coalesce(fetched, wm_data) AS wm_data, match_to_az, az_comp_price, az_lowest_offer, az_fees
FROM listing_stamps FULL JOIN times USING (asin)
