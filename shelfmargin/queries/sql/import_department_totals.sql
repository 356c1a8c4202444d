-- Every department's size after applying the uploaded ones.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS dept_name,
        try_cast(regexp_extract(cells[2], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS num_products
    FROM sheet_rows WHERE sheet = 'departments'
), accepted AS (
    SELECT * FROM typed WHERE upload_id NOT IN (
        SELECT upload_id FROM typed
        WHERE dept_name IS NULL
            OR (cells[2] <> '' AND num_products IS NULL)
    )
), last_rows AS (
    SELECT * FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY dept_name)
), known AS (
    SELECT dept_name, max(num_products) AS num_products FROM departments GROUP BY dept_name
)
SELECT coalesce(k.dept_name, r.dept_name) AS dept_name,
    if(r.row_id IS NULL, k.num_products, r.num_products) AS num_products,
    k.dept_name IS NULL AS is_new
FROM known k FULL JOIN last_rows r ON k.dept_name = r.dept_name
