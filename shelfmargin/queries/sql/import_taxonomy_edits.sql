-- The taxonomy after applying the uploaded choices of what to crawl.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS full_id,
        try_cast(regexp_extract(cells[2], '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS include
    FROM sheet_rows WHERE sheet = 'taxonomy'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE full_id IS NULL
            OR (cells[2] <> '' AND include IS NULL)
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY full_id)
)
SELECT full_id, if(r.row_id IS NULL, t.include, r.include) AS include, subcat_name, active
FROM taxonomy t FULL JOIN last_rows r USING (full_id)
