-- The latest review note of each ASIN.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS asin,
        nullif(cells[2], '') AS notes
    FROM sheet_rows WHERE sheet = 'manual'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE asin IS NULL
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY asin)
)
SELECT asin, notes, row_id FROM last_rows
