-- The keys of all SKUs that are not discontinued.
SELECT sku, asin, wm_id FROM skus WHERE discontinue IS NOT TRUE
