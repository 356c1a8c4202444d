-- The purchases with units waiting to be packed, with their handling flags.
WITH ledger AS (
    SELECT *,
        coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS enroute,
        coalesce(received, 0) - coalesce(packed, 0) - coalesce(returned, 0)
            - coalesce(lost, 0) - coalesce(diff_channel, 0) AS stock
    FROM purchases
)
SELECT purchase_id, sku, p.asin, stock, labeled, lost, pack_date, p.notes,
    fragile, polybag, ingredients, non_joliet, s.expire AS expires
FROM ledger p LEFT JOIN skus s USING (sku)
WHERE stock > 0
