-- The listings worth buying, best profit first.
WITH demand AS (
    SELECT asin, dept_name AS dept, entry.rank / nullif(num_products, 0) AS salesrank
    FROM (SELECT asin, unnest(ranks[:4]) AS entry, generate_subscripts(ranks[:4], 1) AS slot FROM listings)
    JOIN departments ON entry.category_id = departments.category_id
    QUALIFY slot = min(slot) OVER (PARTITION BY asin)
), appraised AS (
    SELECT *, CASE WHEN fees_est <> -1 THEN my_price - wm_price - fees_est END::DECIMAL(12, 2) AS net
    FROM listings LEFT JOIN demand USING (asin)
), shortlist AS (
    SELECT * FROM appraised
    WHERE wm_instock AND free_ship AND net > 0 AND salesrank <= 0.1 AND NOT EXISTS (
        SELECT 1 FROM sheet_rows
        WHERE sheet = 'brands' AND cells[1] <> '' AND lower(trim(cells[1], ' ')) = lower(trim(az_brand, ' '))
    )
)
SELECT asin, row_number() OVER (ORDER BY net DESC, asin) AS position,
    az_name, az_brand, wm_id, wm_price, my_price, fees_est, net, dept, salesrank
FROM shortlist
