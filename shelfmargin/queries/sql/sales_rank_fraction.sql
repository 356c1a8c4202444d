-- Every listing's sales rank as a fraction of its department's size.
WITH demand AS (
    SELECT asin, dept_name AS dept, entry.rank / nullif(num_products, 0) AS salesrank
    FROM (SELECT asin, unnest(ranks[:4]) AS entry, generate_subscripts(ranks[:4], 1) AS slot FROM listings)
    JOIN departments ON entry.category_id = departments.category_id
    QUALIFY slot = min(slot) OVER (PARTITION BY asin)
)
SELECT asin, dept, salesrank FROM listings LEFT JOIN demand USING (asin)
