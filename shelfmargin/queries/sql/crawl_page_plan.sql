-- The search pages of the due categories, and which fit the day's budget.
WITH due AS (
    SELECT *, row_number() OVER (ORDER BY last_searched NULLS LAST, full_id) AS position
    FROM taxonomy
    WHERE active AND (include = 1 OR include IS NULL) AND (
        success NOT IN ('4003', 'totalResults_value_is_0')
        OR last_searched IS NULL
        OR last_searched < TIMESTAMP '2024-01-31' - INTERVAL 30 DAY
    )
), usage AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
        sum(coalesce(num_queries, 0))::BIGINT AS num_queries, count(*) AS entries
    FROM (SELECT DISTINCT * FROM api_calls WHERE call_type = 'search' AND ts IS NOT NULL)
    GROUP BY bucket
), sized AS (
    SELECT *, least(greatest(ceil(coalesce(num_items, 0) / 25), 1), 40)::BIGINT AS pages FROM due
), budgeted AS (
    SELECT *, sum(pages) OVER (ORDER BY position) - pages
        + (SELECT coalesce(sum(num_queries), 0) FROM usage WHERE bucket > TIMESTAMP '2024-01-30') AS calls_before
    FROM sized
)
SELECT full_id, (unnest(range(pages)) * 25 + 1)::INTEGER AS start_index,
    calls_before::BIGINT AS calls_before, calls_before < 4750 AS within_budget
FROM budgeted
