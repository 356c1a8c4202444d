-- The ledger after applying the packing sheets, with each SKU's routing flag.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS purchase_id,
        try_cast(regexp_extract(cells[2], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS labeled,
        try_cast(regexp_extract(cells[3], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS packing,
        try_cast(regexp_extract(cells[4], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS lost,
        CASE WHEN regexp_full_match(cells[5], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cells[5], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS pack_date,
        nullif(cells[6], '') AS notes,
        nullif(cells[7], '') AS sku,
        CASE lower(cells[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS non_joliet
    FROM sheet_rows WHERE sheet = 'packing'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE (cells[2] <> '' AND labeled IS NULL)
            OR (cells[3] <> '' AND packing IS NULL)
            OR (cells[4] <> '' AND lost IS NULL)
            OR (cells[5] <> '' AND pack_date IS NULL)
            OR (cells[8] <> '' AND non_joliet IS NULL)
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY purchase_id)
), added AS (
    SELECT purchase_id, sum(coalesce(packing, 0))::BIGINT AS units FROM accepted GROUP BY purchase_id
), routing AS (
    SELECT sku, if(r.row_id IS NULL, s.non_joliet, r.non_joliet) AS non_joliet
    FROM skus s LEFT JOIN (FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY sku)) r USING (sku)
)
SELECT purchase_id,
    if(r.row_id IS NULL, p.labeled, r.labeled) AS labeled,
    if(r.row_id IS NULL, p.packed, coalesce(p.packed, 0) + units) AS packed,
    if(r.row_id IS NULL, p.lost, r.lost) AS lost,
    if(r.row_id IS NULL, p.pack_date, r.pack_date) AS pack_date,
    if(r.row_id IS NULL, p.notes, r.notes) AS notes,
    routing.non_joliet
FROM purchases p LEFT JOIN last_rows r USING (purchase_id) LEFT JOIN added USING (purchase_id)
LEFT JOIN routing ON routing.sku = p.sku
