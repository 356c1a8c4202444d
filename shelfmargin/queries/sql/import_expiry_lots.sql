-- Every purchase's expiry lots after reading the hand-typed ones.
WITH typed AS (
    SELECT row_id, upload_id, cells,
        nullif(cells[1], '') AS purchase_id,
        nullif(cells[2], '') AS lots
    FROM sheet_rows WHERE sheet = 'expiry'
), pieces AS (
    SELECT row_id, unnest(regexp_split_to_array(lots, '[,;]')) AS piece,
        generate_subscripts(regexp_split_to_array(lots, '[,;]'), 1) AS place
    FROM typed WHERE trim(lots, ' ') <> ''
), parts AS (
    SELECT row_id, place, regexp_extract(
        piece, '^ *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/(?:\d\d|\d{4})) *(?:: *(\d+) *)?$', ['day', 'qty']
    ) AS part
    FROM pieces
), parsed AS (
    SELECT row_id, place, try_cast(part.qty AS BIGINT) AS qty,
        try_strptime(regexp_replace(part.day, '/(\d\d)$', '/20\1'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS day
    FROM parts
), last_rows AS (
    SELECT row_id, purchase_id,
        coalesce((SELECT list({'date': day, 'qty': qty} ORDER BY place) FROM parsed WHERE row_id = t.row_id), [])
            AS expire
    FROM typed t WHERE row_id NOT IN (SELECT row_id FROM parsed WHERE day IS NULL)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY purchase_id)
)
SELECT purchase_id, coalesce(r.expire, p.expire) AS expire, r.row_id IS NOT NULL AS edited
FROM purchases p LEFT JOIN last_rows r USING (purchase_id)
