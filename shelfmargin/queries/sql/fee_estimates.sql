-- The history of fee quotes.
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
)
SELECT * FROM quotes
