-- The lines of all tab-separated reports as one typed table.
WITH reports AS (
    SELECT DISTINCT response_id, regexp_split_to_array(body, '\r?\n') AS lines FROM responses WHERE kind = 'report'
), numbered AS (
    SELECT response_id, string_split(lines[1], chr(9)) AS header,
        unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM reports
), data_lines AS (
    SELECT *, string_split(line, chr(9)) AS cells FROM numbered WHERE line_no > 1 AND line <> ''
)
SELECT response_id, line_no,
    nullif(cells[list_position(header, 'sku')], '') AS sku,
    nullif(cells[list_position(header, 'asin')], '') AS asin,
    try_cast(cells[list_position(header, 'price')] AS DECIMAL(12, 2)) AS price,
    try_cast(regexp_extract(cells[list_position(header, 'quantity')], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS quantity
FROM data_lines
