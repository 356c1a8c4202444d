-- Per SKU and month, the lots that expire among purchases with unpacked units.
WITH ledger AS (
    SELECT *,
        coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS enroute,
        coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0)
            - coalesce(lost, 0) - coalesce(diff_channel, 0) AS stock
    FROM purchases
)
SELECT sku, date_trunc('month', lot.date)::DATE AS month, sum(coalesce(lot.qty, 0))::BIGINT AS units,
    count(DISTINCT purchase_id) AS num_purchases, min(lot.date) AS first_expiry
FROM (SELECT sku, purchase_id, unnest(expire) AS lot FROM ledger WHERE sku IS NOT NULL AND stock > 0)
WHERE lot.date IS NOT NULL
GROUP BY 1, 2
