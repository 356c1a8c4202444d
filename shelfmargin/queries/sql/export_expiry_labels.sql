-- The stored lots of the purchases on the expiry sheet, as display text.
WITH labelled AS (
    SELECT purchase_id,
        [concat_ws(':', strftime(lot.date, '%m/%d/%Y'), lot.qty) FOR lot IN expire IF lot.date IS NOT NULL] AS labels
    FROM purchases
)
SELECT row_id, row_number() OVER (ORDER BY row_id) AS position, purchase_id,
    nullif(array_to_string(labels, ', '), '') AS all_lots, labels[1] AS first_lot
FROM sheet_rows JOIN labelled ON purchase_id = nullif(cells[1], '')
WHERE sheet = 'expiry'
