-- Every active SKU with its flags, balances, price, profit and demand.
WITH ledger AS (
    SELECT *,
        coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS enroute,
        coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0)
            - coalesce(lost, 0) - coalesce(diff_channel, 0) AS stock
    FROM purchases
), balances AS (
    SELECT sku, greatest(sum(enroute), 0)::BIGINT AS enroute, greatest(sum(stock), 0)::BIGINT AS stock
    FROM ledger GROUP BY sku
), demand AS (
    SELECT asin, dept_name AS dept, entry.rank / nullif(num_products, 0) AS salesrank
    FROM (SELECT asin, unnest(ranks[:4]) AS entry, generate_subscripts(ranks[:4], 1) AS slot FROM listings)
    JOIN departments ON entry.category_id = departments.category_id
    QUALIFY slot = min(slot) OVER (PARTITION BY asin)
), appraised AS (
    SELECT *, CASE WHEN fees_est <> -1 THEN my_price - wm_price - fees_est END::DECIMAL(12, 2) AS net
    FROM listings LEFT JOIN demand USING (asin)
)
SELECT sku, asin, skus.wm_id, fragile, polybag, expire, ingredients, discontinue, edit, non_joliet,
    enroute, stock, processing, available, wm_price, my_price, net, salesrank
FROM skus LEFT JOIN balances USING (sku) LEFT JOIN appraised USING (asin)
WHERE discontinue IS NOT TRUE
