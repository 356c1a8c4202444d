-- Each purchase row, and whether its upload was inserted or why not.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS purchase_id,
        nullif(cells[2], '') AS sku,
        nullif(cells[3], '') AS asin,
        try_cast(regexp_extract(cells[4], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS wm_id,
        try_cast(regexp_extract(cells[5], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS bought,
        nullif(cells[6], '') AS notes
    FROM sheet_rows WHERE sheet = 'purchased'
), uploads AS (
    SELECT upload_id,
        count(*) FILTER (
            purchase_id IS NULL OR (cells[4] <> '' AND wm_id IS NULL) OR (cells[5] <> '' AND bought IS NULL)
        ) > 0 AS bad,
        count(DISTINCT purchase_id) < count(*)
            OR bool_or(purchase_id IN (SELECT purchase_id FROM purchases)) AS clash
    FROM typed GROUP BY upload_id
), passed AS (
    SELECT * FROM typed JOIN uploads USING (upload_id) WHERE NOT bad AND NOT clash
), beaten AS (
    SELECT later.upload_id
    FROM passed later JOIN passed earlier USING (purchase_id) WHERE earlier.upload_id < later.upload_id
)
SELECT row_id, upload_id,
    CASE WHEN bad THEN 'bad_cell' WHEN clash OR upload_id IN (FROM beaten) THEN 'key_clash' ELSE 'inserted' END
        AS outcome,
    purchase_id, sku, asin, wm_id, bought, notes
FROM typed JOIN uploads USING (upload_id)
