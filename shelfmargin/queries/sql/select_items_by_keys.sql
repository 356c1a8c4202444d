-- The catalogue rows of the hand-picked item ids.
WITH picked AS (
    SELECT DISTINCT try_cast(regexp_extract(cells[1], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS wm_id
    FROM sheet_rows WHERE sheet = 'add_items'
)
SELECT p.wm_id, i.wm_id IS NOT NULL AS found, name, price, upc, model, brand,
    CASE WHEN found THEN coalesce(lower(in_stock) = 'available', false) END AS in_stock, free_ship
FROM picked p LEFT JOIN retail_items i ON p.wm_id = i.wm_id
WHERE p.wm_id IS NOT NULL
