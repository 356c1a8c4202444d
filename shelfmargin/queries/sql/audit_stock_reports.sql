-- Per SKU, what the latest stock report says and how that differs from the own records.
WITH reports AS (
    SELECT DISTINCT response_id, fetched, regexp_split_to_array(body, '\r?\n') AS lines
    FROM responses WHERE kind = 'report'
), numbered AS (
    SELECT response_id, fetched, string_split(lines[1], chr(9)) AS header,
        string_split(unnest(lines), chr(9)) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM reports
), reported AS (
    SELECT nullif(cells[list_position(header, 'sku')], '') AS sku,
        fetched AS reported_at,
        nullif(cells[list_position(header, 'asin')], '') AS reported_asin,
        try_cast(cells[list_position(header, 'price')] AS DECIMAL(12, 2)) AS reported_price,
        try_cast(regexp_extract(cells[list_position(header, 'quantity')], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)
            AS reported_quantity
    FROM numbered WHERE line_no > 1 AND sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY fetched DESC, response_id DESC, line_no DESC) = 1
), priced AS (
    SELECT asin, nullif(comp_price, 0) AS c, nullif(lowest_fba, 0) AS f, nullif(lowest_merch, 0) * 1.15 AS m,
        round_even(CASE WHEN c IS NOT NULL AND f IS NOT NULL AND m IS NULL THEN f ELSE least(c, f, m) END, 2)
            ::DECIMAL(12, 2) AS target
    FROM listings
), own AS (
    SELECT sku, asin, available, target, true AS known FROM skus LEFT JOIN priced USING (asin)
)
SELECT sku, reported_at, reported_asin, reported_price, reported_quantity,
    reported_quantity - available AS quantity_gap,
    (reported_price - target)::DECIMAL(12, 2) AS price_gap,
    CASE
        WHEN known IS NULL THEN 'unknown_sku'
        WHEN reported_at IS NULL THEN 'not_reported'
        WHEN reported_asin <> asin THEN 'asin_differs'
        WHEN quantity_gap <> 0 THEN 'quantity_differs'
        WHEN price_gap <> 0 THEN 'price_differs'
    END AS finding
FROM reported FULL JOIN own USING (sku)
