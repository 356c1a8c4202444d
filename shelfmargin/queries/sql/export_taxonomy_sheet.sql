-- The taxonomy under the sheet's header, as CSV keeps it: empty text is null.
SELECT nullif(full_id, '') AS full_id, include, nullif(dept_name, '') AS dept_name,
    nullif(cat_name, '') AS cat_name, nullif(subcat_name, '') AS subcat_name, NULL::VARCHAR AS reviewer,
    active, nullif(success, '') AS success, last_searched, num_items
FROM taxonomy
