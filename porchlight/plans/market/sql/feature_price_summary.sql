-- Median price per square foot by feature value, against the county's.
WITH listings AS (
    SELECT county, last_price / sqft AS unit_price, median(unit_price) OVER (PARTITION BY county) AS county_median,
        lower(regexp_replace(
            COLUMNS(['waterfront', 'garage', 'cooling', 'ownership', 'high_school']), '^[\pZ\s]+|[\pZ\s]+$', '', 'g'
        ))
    FROM latest_rows
    WHERE last_price > 0 AND sqft > 0
)
SELECT
    county,
    feature,
    if(text IS NULL OR text IN ('', 'nan'), 'empty', text) AS value,
    count(*) AS n_listings,
    median(unit_price) AS median_unit_price,
    median(unit_price) / any_value(county_median) AS county_ratio
FROM listings UNPIVOT INCLUDE NULLS (text FOR feature IN (waterfront, garage, cooling, ownership, high_school))
GROUP BY ALL
