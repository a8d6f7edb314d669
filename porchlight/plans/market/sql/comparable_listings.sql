-- Each listing's five nearest in floor area, found by brute force.
WITH listings AS (
    SELECT county, upper(town) AS town, n_bedrooms, sqft, ml_num, last_price
    FROM latest_rows
    WHERE last_price > 0 AND sqft > 0
)
SELECT
    own.ml_num,
    (row_number() OVER (PARTITION BY own.ml_num ORDER BY abs(own.sqft - other.sqft), other.ml_num))::INTEGER AS place,
    other.ml_num AS comp_ml_num,
    abs(own.sqft - other.sqft) AS sqft_gap,
    own.last_price AS price,
    other.last_price AS comp_price
FROM listings AS own JOIN listings AS other USING (county, town, n_bedrooms)
WHERE own.ml_num <> other.ml_num
QUALIFY place <= 5
