-- Search calls over the 24 hours up to each bucket.
WITH usage AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
        sum(coalesce(num_queries, 0))::BIGINT AS num_queries, count(*) AS entries
    FROM (SELECT DISTINCT * FROM api_calls WHERE call_type = 'search' AND ts IS NOT NULL)
    GROUP BY bucket
)
SELECT bucket,
    (sum(num_queries) OVER (ORDER BY bucket RANGE INTERVAL 1439 MINUTE PRECEDING))::BIGINT AS trailing_calls,
    trailing_calls >= 4750 AS over_budget
FROM usage
