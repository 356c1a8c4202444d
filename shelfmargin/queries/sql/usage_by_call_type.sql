-- Marketplace calls per minute, with one column per call type.
SELECT date_trunc('minute', ts) AS bucket,
    (sum(coalesce(num_queries, 0)) FILTER (call_type = 'match'))::BIGINT AS match_calls,
    (sum(coalesce(num_queries, 0)) FILTER (call_type = 'buy_box'))::BIGINT AS buy_box_calls,
    (sum(coalesce(num_queries, 0)) FILTER (call_type = 'offers'))::BIGINT AS offers_calls,
    (sum(coalesce(num_queries, 0)) FILTER (call_type = 'fees'))::BIGINT AS fees_calls,
    (sum(coalesce(num_queries, 0)) FILTER (call_type = 'supply'))::BIGINT AS supply_calls
FROM (SELECT DISTINCT * FROM api_calls)
WHERE ts IS NOT NULL AND call_type IN ('match', 'buy_box', 'offers', 'fees', 'supply')
GROUP BY bucket
