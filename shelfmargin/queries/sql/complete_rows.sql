-- Sparse draft rows, filled in from listings and SKUs.
WITH drafts AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS asin,
        try_cast(regexp_extract(cells[2], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS wm_id,
        nullif(cells[3], '') AS sku,
        nullif(cells[4], '') AS name,
        nullif(cells[5], '') AS upc,
        nullif(cells[6], '') AS az_brand,
        nullif(cells[7], '') AS notes,
        len([cell FOR cell IN cells[:7] IF cell <> '']) <= 2 AS sparse
    FROM sheet_rows WHERE sheet = 'drafts'
), resolved AS (
    SELECT * REPLACE (CASE
        WHEN asin IS NOT NULL OR NOT sparse THEN asin
        WHEN wm_id IS NOT NULL THEN (SELECT min(asin) FROM listings WHERE wm_id = d.wm_id)
        ELSE (SELECT asin FROM skus WHERE sku = d.sku)
    END AS asin)
    FROM drafts d
)
SELECT row_id, r.asin, coalesce(nullif(l.wm_id, 0), r.wm_id) AS wm_id, r.sku,
    coalesce(nullif(s.my_name, ''), nullif(l.az_name, ''), r.name) AS name,
    coalesce(nullif(l.upc, ''), r.upc) AS upc, coalesce(nullif(l.az_brand, ''), r.az_brand) AS az_brand, r.notes
FROM resolved r
LEFT JOIN listings l ON sparse AND l.asin = r.asin
LEFT JOIN skus s ON l.asin IS NOT NULL AND s.sku = r.sku
