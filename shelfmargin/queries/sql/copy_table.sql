-- The ledger with chosen, reordered columns.
SELECT sku, purchase_id, notes, bought, received, expire FROM purchases
