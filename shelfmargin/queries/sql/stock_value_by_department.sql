-- All units held, valued at cost and expected profit per department.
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
), demand AS (
    SELECT asin, dept_name AS dept, entry.rank / nullif(num_products, 0) AS salesrank
    FROM (SELECT asin, unnest(ranks[:4]) AS entry, generate_subscripts(ranks[:4], 1) AS slot FROM listings)
    JOIN departments ON entry.category_id = departments.category_id
    QUALIFY slot = min(slot) OVER (PARTITION BY asin)
), appraised AS (
    SELECT *, CASE WHEN fees_est <> -1 THEN my_price - wm_price - fees_est END::DECIMAL(12, 2) AS net
    FROM listings LEFT JOIN demand USING (asin)
), held AS (
    SELECT asin, coalesce(enroute, 0) + coalesce(stock, 0) + coalesce(processing, 0) + coalesce(available, 0) AS n
    FROM all_skus LEFT JOIN balances USING (sku)
)
SELECT coalesce(dept, '(none)') AS dept, count(*) AS num_skus, sum(n)::BIGINT AS units,
    coalesce(sum(n * wm_price), 0)::DECIMAL(38, 2) AS cost_value,
    coalesce(sum(n * net), 0)::DECIMAL(38, 2) AS expected_profit,
    count(*) - count(net) AS unpriced_skus
FROM held LEFT JOIN appraised USING (asin)
WHERE n > 0
GROUP BY 1
