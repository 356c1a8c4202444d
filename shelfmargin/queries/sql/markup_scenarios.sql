-- Each department's shortlist under every pair of markups.
WITH scenarios AS (
    SELECT box_markup::INTEGER AS box_markup, no_box_markup::INTEGER AS no_box_markup
    FROM range(0, 31, 5) AS with_box(box_markup), range(0, 31, 5) AS without_box(no_box_markup)
), demand AS (
    SELECT asin, dept_name AS dept, entry.rank / nullif(num_products, 0) AS salesrank
    FROM (SELECT asin, unnest(ranks[:4]) AS entry, generate_subscripts(ranks[:4], 1) AS slot FROM listings)
    JOIN departments ON entry.category_id = departments.category_id
    QUALIFY slot = min(slot) OVER (PARTITION BY asin)
), sellable AS (
    SELECT * FROM listings JOIN demand USING (asin)
    WHERE wm_instock AND free_ship AND salesrank <= 0.1 AND NOT EXISTS (
        SELECT 1 FROM sheet_rows
        WHERE sheet = 'brands' AND cells[1] <> '' AND lower(trim(cells[1], ' ')) = lower(trim(az_brand, ' '))
    )
), priced AS (
    SELECT asin, dept, box_markup, no_box_markup, nullif(comp_price, 0) AS c, nullif(lowest_fba, 0) AS f,
        nullif(lowest_merch, 0) * (100 + if(c IS NULL, no_box_markup, box_markup)) * 0.01 AS m,
        round_even(CASE WHEN c IS NOT NULL AND f IS NOT NULL AND m IS NULL THEN f ELSE least(c, f, m) END, 2)
            ::DECIMAL(12, 2) AS target,
        CASE WHEN fees_est <> -1 THEN coalesce(target, my_price) - wm_price - fees_est END AS net,
        coalesce(net > 0, false) AS passes
    FROM sellable, scenarios
), compared AS (
    SELECT *, bool_or(passes AND box_markup = 15 AND no_box_markup = 15) OVER (PARTITION BY asin) AS passed FROM priced
), grid AS (
    SELECT DISTINCT box_markup, no_box_markup, dept_name AS dept FROM scenarios, departments
)
SELECT box_markup, no_box_markup, dept,
    count(*) FILTER (passes) AS shortlisted,
    coalesce(sum(net) FILTER (passes), 0)::DECIMAL(38, 2) AS total_net,
    count(*) FILTER (passes AND NOT passed) AS gained,
    count(*) FILTER (passed AND NOT passes) AS dropped
FROM grid LEFT JOIN compared USING (box_markup, no_box_markup, dept)
GROUP BY ALL
