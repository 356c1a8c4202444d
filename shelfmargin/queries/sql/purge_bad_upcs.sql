-- The items whose barcode is missing or all digits.
SELECT wm_id, upc, name, price FROM retail_items WHERE upc IS NULL OR regexp_full_match(upc, '[0-9]+')
