-- Every listing's quoted price, fee and stamp after applying the latest answers.
WITH answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM responses WHERE kind = 'fees'
), good AS (
    SELECT * FROM answers WHERE document IS NOT NULL AND (document ->> '$.errors[0].code') IS NULL
), entries AS (
    SELECT response_id, fetched, unnest(document -> '$.results[*]') AS entry,
        generate_subscripts(document -> '$.results[*]', 1)::INTEGER AS position
    FROM good
), quotes AS (
    SELECT response_id, position, fetched,
        entry ->> 'id_value' AS asin,
        try_cast(entry ->> 'listing_price' AS DECIMAL(12, 2)) AS my_price,
        CASE WHEN (entry ->> '$.error.code') <> '' THEN -1
            ELSE try_cast(entry ->> 'total_fees_estimate' AS DECIMAL(12, 2)) END AS fees_est
    FROM entries
), newest AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY fetched DESC, response_id DESC, position DESC) = 1
), asked AS (
    SELECT asin, max(fetched) AS last_asked
    FROM (SELECT unnest(requested_keys) AS asin, fetched FROM good) GROUP BY asin
)
SELECT asin,
    if(n.position IS NULL, l.my_price, n.my_price) AS my_price,
    if(n.position IS NULL, l.fees_est, n.fees_est) AS fees_est,
    coalesce(last_asked, az_fees) AS az_fees
FROM listings l LEFT JOIN newest n USING (asin) LEFT JOIN asked USING (asin) LEFT JOIN listing_stamps USING (asin)
