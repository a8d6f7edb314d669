-- The dates on which a listing's day price differs from its previous one.
SELECT
    ml_num, ingest_date, previous_date, old_price,
    price AS new_price,
    if(price < old_price, 'cut', 'raised') AS change
FROM price_steps
WHERE price <> old_price
