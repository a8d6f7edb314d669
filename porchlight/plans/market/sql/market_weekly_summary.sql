-- Each town's weekly figures, from each listing's last row of the week.
WITH sightings AS (
    SELECT *, date_trunc('week', ingest_date)::DATE AS week_start
    FROM (SELECT DISTINCT ON (ml_num, ingest_date) * FROM listing_history
          WHERE ml_num <> '' AND last_price >= 1 ORDER BY last_price, COLUMNS(*) NULLS FIRST)
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY ml_num, week_start)
),
weeks AS (
    SELECT
        week_start,
        county,
        upper(town) AS town,
        count(*) AS n_listings,
        median(last_price) AS median_price,
        median(days_on_mkt) AS median_days,
        avg((last_price < original_lp)::INTEGER) AS reduced_share
    FROM sightings
    GROUP BY week_start, county, upper(town)
)
SELECT weeks.*, weeks.median_price / earlier.median_price AS price_ratio
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.county = weeks.county AND earlier.town = weeks.town AND earlier.week_start = weeks.week_start - 7
