-- Every listing's price as its competition sets it.
WITH competition AS (
    SELECT *, nullif(comp_price, 0) AS c, nullif(lowest_fba, 0) AS f, nullif(lowest_merch, 0) * 1.15 AS m
    FROM listings
), priced AS (
    SELECT *,
        round_even(CASE WHEN c IS NOT NULL AND f IS NOT NULL AND m IS NULL THEN f ELSE least(c, f, m) END, 2)
            ::DECIMAL(12, 2) AS price
    FROM competition
)
SELECT asin, price AS target_price, coalesce(price, my_price) AS my_price FROM priced
