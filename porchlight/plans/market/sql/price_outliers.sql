-- Listings beyond 1.5 interquartile ranges from their town's quartiles.
SELECT
    ml_num, county, town, unit_price, q1, q3,
    CASE
        WHEN unit_price < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN unit_price > q3 + 1.5 * (q3 - q1) THEN 'high'
    END AS side
FROM (
    SELECT
        ml_num, county, upper(town) AS town, last_price / sqft AS unit_price,
        quantile_cont(unit_price, 0.25) OVER towns AS q1,
        quantile_cont(unit_price, 0.75) OVER towns AS q3
    FROM latest_rows
    WHERE last_price > 0 AND sqft > 0
    WINDOW towns AS (PARTITION BY county, upper(town))
    QUALIFY count(*) OVER towns >= 5
)
WHERE side IS NOT NULL
