-- The brands that may not be sold, and when that was checked.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS brand,
        CASE WHEN regexp_full_match(cells[2], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cells[2], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS checked_date
    FROM sheet_rows WHERE sheet = 'brands'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE brand IS NULL
            OR (cells[2] <> '' AND checked_date IS NULL)
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY brand)
)
SELECT brand, coalesce(checked_date, DATE '2024-01-31') AS checked_date FROM last_rows
