-- The 100 items whose data is oldest.
SELECT wm_id, (row_number() OVER (ORDER BY fetched NULLS LAST, wm_id))::INTEGER AS position,
    name, price, upc, model, brand, coalesce(lower(in_stock) = 'available', false) AS in_stock, free_ship
FROM retail_items
QUALIFY position <= 100
