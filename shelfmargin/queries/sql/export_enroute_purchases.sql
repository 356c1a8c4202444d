-- The purchases that still have units on their way.
SELECT purchase_id, sku, asin, wm_name, bought, received, cancelled, lost, notes,
    coalesce(bought, 0) - coalesce(received, 0) - coalesce(cancelled, 0) AS enroute
FROM purchases WHERE enroute > 0
