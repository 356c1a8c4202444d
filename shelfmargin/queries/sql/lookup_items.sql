-- Every item of every good lookup response.
WITH answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM responses WHERE kind = 'lookup'
), good AS (
    SELECT * FROM answers WHERE document IS NOT NULL AND (document ->> '$.errors[0].code') IS NULL
), entries AS (
    SELECT response_id, fetched, unnest(document -> '$.items[*]') AS entry,
        generate_subscripts(document -> '$.items[*]', 1)::INTEGER AS position
    FROM good
), items AS (
    SELECT response_id, position, fetched,
        try_cast(entry ->> 'itemId' AS BIGINT) AS wm_id,
        entry ->> 'name' AS name,
        try_cast(entry ->> 'salePrice' AS DECIMAL(12, 2)) AS price,
        entry ->> 'upc' AS upc,
        entry ->> 'modelNumber' AS model,
        entry ->> 'brandName' AS brand,
        entry ->> 'stock' AS in_stock,
        try_cast(entry ->> 'availableOnline' AS BOOLEAN) AS avail_online,
        CASE lower(entry ->> 'freeShippingOver35Dollars') WHEN 'true' THEN 'true' WHEN 'false' THEN 'false' END
            AS free_ship,
        try_cast(entry ->> 'clearance' AS BOOLEAN) AS clearance
    FROM entries
)
SELECT * FROM items
