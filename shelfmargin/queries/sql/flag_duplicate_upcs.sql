-- Every item, and whether another has the same barcode.
SELECT wm_id, upc, count(upc) OVER (PARTITION BY upc) > 1 AS dup FROM retail_items
