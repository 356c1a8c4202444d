-- Every listing with its item's current price, shipping and stock state.
SELECT asin, l.wm_id,
    if(i.wm_id IS NULL, l.wm_price, i.price) AS wm_price,
    if(i.wm_id IS NULL, l.free_ship,
        CASE lower(i.free_ship) WHEN 'true' THEN true WHEN 'false' THEN false END) AS free_ship,
    if(i.wm_id IS NULL, l.wm_instock,
        CASE lower(i.in_stock) WHEN 'available' THEN true WHEN 'not available' THEN false END) AS wm_instock
FROM listings l LEFT JOIN retail_items i ON l.wm_id = i.wm_id
