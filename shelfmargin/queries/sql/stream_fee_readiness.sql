-- Each listing's latest time per stage, and whether it is ready for a fee quote.
WITH valid AS (
    SELECT DISTINCT * FROM stamp_events
    WHERE asin IS NOT NULL AND ts IS NOT NULL
        AND stage IN ('wm_data', 'match_to_az', 'az_comp_price', 'az_lowest_offer', 'az_fees')
), times AS (
    SELECT asin,
        max(ts) FILTER (stage = 'wm_data') AS wm_data,
        max(ts) FILTER (stage = 'match_to_az') AS match_to_az,
        max(ts) FILTER (stage = 'az_comp_price') AS az_comp_price,
        max(ts) FILTER (stage = 'az_lowest_offer') AS az_lowest_offer,
        max(ts) FILTER (stage = 'az_fees') AS az_fees
    FROM valid GROUP BY asin
)
SELECT *, az_comp_price IS NOT NULL AND az_lowest_offer IS NOT NULL
    AND (az_fees IS NULL OR (az_fees < az_comp_price AND az_fees < az_lowest_offer)) AS ready
FROM times
