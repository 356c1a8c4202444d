-- The categories to crawl next, longest unsearched first.
WITH due AS (
    SELECT *, row_number() OVER (ORDER BY last_searched NULLS LAST, full_id) AS position
    FROM taxonomy
    WHERE active AND (include = 1 OR include IS NULL) AND (
        success NOT IN ('4003', 'totalResults_value_is_0')
        OR last_searched IS NULL
        OR last_searched < TIMESTAMP '2024-01-31' - INTERVAL 30 DAY
    )
)
SELECT full_id, position, last_searched FROM due
