-- Item ids that a lookup asked for and did not get, or got without asking.
WITH answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM responses WHERE kind = 'lookup'
), good AS (
    SELECT * FROM answers WHERE document IS NOT NULL AND (document ->> '$.errors[0].code') IS NULL
), requested AS (
    SELECT response_id, unnest(wm_ids) AS wm_id FROM good
), returned AS (
    SELECT response_id, try_cast(unnest(document ->> '$.items[*].itemId') AS BIGINT) AS wm_id FROM good
)
SELECT *, 'missing' AS side FROM (FROM requested EXCEPT FROM returned) WHERE wm_id IS NOT NULL
UNION ALL
SELECT *, 'extra' AS side FROM (FROM returned EXCEPT FROM requested) WHERE wm_id IS NOT NULL
