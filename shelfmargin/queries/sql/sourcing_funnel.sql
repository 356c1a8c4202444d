-- Per retailer category, the items stored, matched, priced and profitable.
WITH profits AS (
    SELECT wm_id, CASE WHEN fees_est <> -1 THEN my_price - wm_price - fees_est END::DECIMAL(12, 2) AS net
    FROM listings
)
SELECT full_id,
    count(DISTINCT i.wm_id) AS num_stored,
    count(DISTINCT p.wm_id) AS num_matched,
    count(DISTINCT p.wm_id) FILTER (net IS NOT NULL) AS num_priced,
    count(DISTINCT p.wm_id) FILTER (net > 0) AS num_profitable,
    max(net) AS best_net
FROM taxonomy LEFT JOIN retail_items i ON path = full_id LEFT JOIN profits p ON p.wm_id = i.wm_id
GROUP BY full_id
