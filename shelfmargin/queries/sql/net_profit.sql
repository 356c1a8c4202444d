-- Every listing's profit per unit. A fee of -1 marks a refused quote.
SELECT asin, CASE WHEN fees_est <> -1 THEN my_price - wm_price - fees_est END::DECIMAL(12, 2) AS net FROM listings
