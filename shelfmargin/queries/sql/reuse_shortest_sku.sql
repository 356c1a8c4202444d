-- Each purchase row with the shortest SKU that its ASIN already has.
WITH shortest AS (
    SELECT asin, sku FROM skus QUALIFY row_number() OVER (PARTITION BY asin ORDER BY length(sku), sku) = 1
)
SELECT row_id, nullif(cells[3], '') AS asin, nullif(cells[2], '') AS typed_sku,
    coalesce(s.sku, typed_sku) AS sku, s.sku IS NOT NULL AS reused
FROM sheet_rows LEFT JOIN shortest s ON s.asin = nullif(cells[3], '')
WHERE sheet = 'purchased'
