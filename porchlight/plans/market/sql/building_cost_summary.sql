-- Median price and monthly cost of each named building.
SELECT
    county,
    town,
    building,
    count(*) AS n_listings,
    median(last_price) AS median_price,
    count(maintenance + taxes) AS n_costed,
    median(maintenance + taxes / 12) AS median_monthly_cost
FROM (
    SELECT
        county,
        upper(town) AS town,
        upper(regexp_replace(building_complex, '^[\pZ\s]+|[\pZ\s]+$', '', 'g')) AS building,
        last_price,
        try_cast(regexp_extract(monthly_maintenance, '^[\pZ\s]*(\d{1,12}(\.\d{1,2})?)[\pZ\s]*$', 1) AS DOUBLE)
            AS maintenance,
        try_cast(regexp_extract(taxes, '^[\pZ\s]*(\d{1,12}(\.\d{1,2})?)[\pZ\s]*$', 1) AS DOUBLE) AS taxes
    FROM latest_rows
)
WHERE building NOT IN ('', 'EMPTY', 'NAN') AND last_price >= 1
GROUP BY county, town, building
