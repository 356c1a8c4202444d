-- The SKUs after registering new ones, with their balances.
WITH ledger AS (
    SELECT *,
        coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS enroute,
        coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0)
            - coalesce(lost, 0) - coalesce(diff_channel, 0) AS stock
    FROM purchases
), balances AS (
    SELECT sku, greatest(sum(enroute), 0)::BIGINT AS enroute, greatest(sum(stock), 0)::BIGINT AS stock
    FROM ledger GROUP BY sku
), all_skus AS (
    SELECT sku, asin, wm_id, wm_name, az_name, processing, available, false AS is_new FROM skus
    UNION ALL
    SELECT sku, asin, wm_id, wm_name, az_name, NULL, NULL, true FROM purchases
    WHERE omit_from_skus IS NOT TRUE AND sku IS NOT NULL AND sku NOT IN (SELECT sku FROM skus)
    QUALIFY purchase_id = min(purchase_id) OVER (PARTITION BY sku)
)
SELECT sku, asin, wm_id, wm_name, az_name, is_new, enroute, stock FROM all_skus LEFT JOIN balances USING (sku)
