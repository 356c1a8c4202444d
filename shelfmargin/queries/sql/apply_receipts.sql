-- The ledger after applying the receiving sheets.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS purchase_id,
        try_cast(regexp_extract(cells[2], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS received,
        try_cast(regexp_extract(cells[3], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS cancelled,
        try_cast(regexp_extract(cells[4], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS lost,
        nullif(cells[5], '') AS notes
    FROM sheet_rows WHERE sheet = 'receipts'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE (cells[2] <> '' AND received IS NULL)
            OR (cells[3] <> '' AND cancelled IS NULL)
            OR (cells[4] <> '' AND lost IS NULL)
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY purchase_id)
)
SELECT purchase_id,
    if(r.row_id IS NULL, p.received, r.received) AS received,
    if(r.row_id IS NULL, p.cancelled, r.cancelled) AS cancelled,
    if(r.row_id IS NULL, p.lost, r.lost) AS lost,
    if(r.row_id IS NULL, p.notes, r.notes) AS notes,
    r.row_id IS NOT NULL AS edited
FROM purchases p LEFT JOIN last_rows r USING (purchase_id)
