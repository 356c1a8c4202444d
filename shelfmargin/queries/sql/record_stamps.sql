-- The stamps after folding in the log of refresh events.
WITH valid AS (
    SELECT DISTINCT * FROM stamp_events
    WHERE asin IS NOT NULL AND ts IS NOT NULL
        AND stage IN ('wm_data', 'match_to_az', 'az_comp_price', 'az_lowest_offer', 'az_fees')
), times AS (
    SELECT asin,
        date_trunc('second', arg_max(ts, event_id) FILTER (stage = 'wm_data')) AS wm_data,
        date_trunc('second', arg_max(ts, event_id) FILTER (stage = 'match_to_az')) AS match_to_az,
        date_trunc('second', arg_max(ts, event_id) FILTER (stage = 'az_comp_price')) AS az_comp_price,
        date_trunc('second', arg_max(ts, event_id) FILTER (stage = 'az_lowest_offer')) AS az_lowest_offer,
        date_trunc('second', arg_max(ts, event_id) FILTER (stage = 'az_fees')) AS az_fees
    FROM valid GROUP BY asin
)
SELECT asin,
    coalesce(t.wm_data, s.wm_data) AS wm_data,
    coalesce(t.match_to_az, s.match_to_az) AS match_to_az,
    coalesce(t.az_comp_price, s.az_comp_price) AS az_comp_price,
    coalesce(t.az_lowest_offer, s.az_lowest_offer) AS az_lowest_offer,
    coalesce(t.az_fees, s.az_fees) AS az_fees
FROM listing_stamps s FULL JOIN times t USING (asin)
