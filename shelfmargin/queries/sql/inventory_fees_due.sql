-- The SKUs repriced in this run whose fee quote is from before it.
SELECT sku, asin, az_fees FROM skus JOIN listing_stamps USING (asin)
WHERE az_comp_price > TIMESTAMP '2024-01-29' AND az_lowest_offer > TIMESTAMP '2024-01-29'
    AND az_fees < TIMESTAMP '2024-01-29'
