-- The listings repriced since their last fee quote.
WITH competition AS (
    SELECT *, nullif(comp_price, 0) AS c, nullif(lowest_fba, 0) AS f, nullif(lowest_merch, 0) * 1.15 AS m
    FROM listings
), priced AS (
    SELECT *,
        round_even(CASE WHEN c IS NOT NULL AND f IS NOT NULL AND m IS NULL THEN f ELSE least(c, f, m) END, 2)
            ::DECIMAL(12, 2) AS price
    FROM competition
)
SELECT asin, az_fees, price AS ask_price
FROM priced JOIN listing_stamps USING (asin)
WHERE coalesce(comp_price, lowest_fba, lowest_merch) IS NOT NULL
    AND az_comp_price IS NOT NULL AND az_lowest_offer IS NOT NULL
    AND (az_fees IS NULL OR (az_fees < az_comp_price AND az_fees < az_lowest_offer))
