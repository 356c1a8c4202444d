-- Every SKU's handling flags after applying the flag sheets.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS sku,
        CASE lower(cells[2]) WHEN 'true' THEN true WHEN 'false' THEN false END AS fragile,
        CASE lower(cells[3]) WHEN 'true' THEN true WHEN 'false' THEN false END AS polybag,
        CASE lower(cells[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS expire,
        CASE lower(cells[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ingredients,
        CASE lower(cells[6]) WHEN 'true' THEN true WHEN 'false' THEN false END AS discontinue,
        CASE lower(cells[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS edit,
        CASE lower(cells[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS non_joliet
    FROM sheet_rows WHERE sheet = 'flags'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE (cells[2] <> '' AND fragile IS NULL)
            OR (cells[3] <> '' AND polybag IS NULL)
            OR (cells[4] <> '' AND expire IS NULL)
            OR (cells[5] <> '' AND ingredients IS NULL)
            OR (cells[6] <> '' AND discontinue IS NULL)
            OR (cells[7] <> '' AND edit IS NULL)
            OR (cells[8] <> '' AND non_joliet IS NULL)
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY sku)
)
SELECT sku,
    if(r.row_id IS NULL, s.fragile, r.fragile) AS fragile,
    if(r.row_id IS NULL, s.polybag, r.polybag) AS polybag,
    if(r.row_id IS NULL, s.expire, r.expire) AS expire,
    if(r.row_id IS NULL, s.ingredients, r.ingredients) AS ingredients,
    if(r.row_id IS NULL, s.discontinue, r.discontinue) AS discontinue,
    if(r.row_id IS NULL, s.edit, r.edit) AS edit,
    if(r.row_id IS NULL, s.non_joliet, r.non_joliet) AS non_joliet
FROM skus s LEFT JOIN last_rows r USING (sku)
