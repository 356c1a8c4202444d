-- Five-minute totals of search calls, and the log entries behind them.
WITH usage AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
        sum(coalesce(num_queries, 0))::BIGINT AS num_queries, count(*) AS entries
    FROM (SELECT DISTINCT * FROM api_calls WHERE call_type = 'search' AND ts IS NOT NULL)
    GROUP BY bucket
)
SELECT * FROM usage
