-- Every row that the uploaded ASIN renames change.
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
), pairs AS (
    SELECT DISTINCT cells[1] AS old_asin, cells[2] AS new_asin
    FROM sheet_rows WHERE sheet = 'renames' AND cells[1] <> '' AND cells[2] <> ''
), mapping AS (
    SELECT * FROM pairs p
    WHERE old_asin <> new_asin AND 1 = (
        SELECT count(*) FROM pairs o
        WHERE o.old_asin IN (p.old_asin, p.new_asin) OR o.new_asin IN (p.old_asin, p.new_asin)
    )
), holders AS (
    SELECT 'purchases' AS table_name, purchase_id AS row_key, asin FROM purchases
    UNION ALL SELECT 'listings', asin, asin FROM listings
    UNION ALL SELECT 'listing_stamps', asin, asin FROM listing_stamps
    UNION ALL SELECT 'review_notes', asin, asin FROM last_rows
)
SELECT table_name, row_key, old_asin, new_asin, NULL::VARCHAR AS notes
FROM holders h JOIN mapping ON asin = old_asin
WHERE NOT EXISTS (SELECT 1 FROM holders o WHERE o.table_name = h.table_name AND o.asin = new_asin)
UNION ALL
SELECT 'skus', sku, old_asin, new_asin,
    coalesce(notes || '. ', '') || 'asin changed from ' || old_asin || ' to ' || new_asin
FROM skus JOIN mapping ON asin = old_asin
