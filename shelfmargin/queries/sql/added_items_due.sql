-- What is still to be quoted for the hand-picked items.
WITH picked AS (
    SELECT DISTINCT try_cast(regexp_extract(cells[1], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS wm_id
    FROM sheet_rows WHERE sheet = 'add_items'
), stages AS (
    SELECT *, 'az_comp_price' AS stage, az_comp_price AS last_done FROM listing_stamps
    UNION ALL
    SELECT *, 'az_lowest_offer' AS stage, az_lowest_offer AS last_done FROM listing_stamps
    UNION ALL
    SELECT *, 'az_fees' AS stage, az_fees AS last_done FROM listing_stamps
)
SELECT asin, stage, wm_id, last_done FROM listings JOIN picked USING (wm_id) JOIN stages USING (asin)
WHERE (last_done IS NULL OR last_done < TIMESTAMP '2024-01-29') AND if(
    stage = 'az_fees',
    az_comp_price > TIMESTAMP '2024-01-29' AND az_lowest_offer > TIMESTAMP '2024-01-29',
    match_to_az >= TIMESTAMP '2024-01-29'
)
