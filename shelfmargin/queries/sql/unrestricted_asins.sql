-- The SKUs whose ASIN has never been noted as hazardous or restricted.
SELECT sku, asin FROM skus
WHERE asin IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM purchases p
    WHERE p.asin = skus.asin AND (p.notes ILIKE '%hazmat%' OR p.notes ILIKE '%restricted%')
)
