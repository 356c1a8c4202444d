-- The discontinued SKUs of which nothing is left anywhere.
WITH ledger AS (
    SELECT *,
        coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS enroute,
        coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0)
            - coalesce(lost, 0) - coalesce(diff_channel, 0) AS stock
    FROM purchases
), balances AS (
    SELECT sku, greatest(sum(enroute), 0)::BIGINT AS enroute, greatest(sum(stock), 0)::BIGINT AS stock
    FROM ledger GROUP BY sku
)
SELECT sku, asin, enroute, stock, processing, available FROM skus JOIN balances USING (sku)
WHERE discontinue AND enroute + stock + processing + available = 0
