-- Every SKU carried through the whole history of renames.
WITH RECURSIVE moves AS (
    SELECT row_id, cells[1] AS old_asin, cells[2] AS new_asin
    FROM sheet_rows WHERE sheet = 'renames' AND cells[1] <> '' AND cells[2] <> '' AND cells[1] <> cells[2]
), walk AS (
    SELECT sku, asin AS first_asin, asin AS final_asin, 0::BIGINT AS renames, NULL::BIGINT AS last_row_id FROM skus
    UNION ALL
    SELECT sku, first_asin, arg_min(new_asin, row_id), renames + 1, min(row_id)
    FROM walk JOIN moves ON old_asin = final_asin AND (last_row_id IS NULL OR row_id > last_row_id)
    GROUP BY sku, first_asin, renames
)
SELECT * FROM walk QUALIFY renames = max(renames) OVER (PARTITION BY sku)
