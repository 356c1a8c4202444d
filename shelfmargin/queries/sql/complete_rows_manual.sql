-- Sparse draft rows, filled in from past purchases, listings and review notes.
WITH drafts AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS asin,
        try_cast(regexp_extract(cells[2], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS wm_id,
        nullif(cells[3], '') AS sku,
        nullif(cells[4], '') AS name,
        nullif(cells[5], '') AS upc,
        nullif(cells[6], '') AS az_brand,
        nullif(cells[7], '') AS notes,
        len([cell FOR cell IN cells[:7] IF cell <> '']) <= 2 AS sparse
    FROM sheet_rows WHERE sheet = 'drafts'
), typed AS (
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
), resolved AS (
    SELECT * REPLACE (
        if(sparse AND asin IS NULL, (SELECT min(asin) FROM purchases WHERE wm_id = d.wm_id), asin) AS asin
    )
    FROM drafts d
)
SELECT r.row_id, r.asin, coalesce(nullif(l.wm_id, 0), r.wm_id) AS wm_id, r.sku, r.name,
    coalesce(nullif(l.upc, ''), r.upc) AS upc, coalesce(nullif(l.az_brand, ''), r.az_brand) AS az_brand,
    coalesce(n.notes, r.notes) AS notes
FROM resolved r
LEFT JOIN listings l ON sparse AND l.asin = r.asin
LEFT JOIN last_rows n ON sparse AND n.asin = r.asin
