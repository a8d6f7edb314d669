-- New, gone and active listings for every county and week.
WITH spans AS (
    SELECT
        ml_num,
        date_trunc('week', min(ingest_date))::DATE AS first_week,
        date_trunc('week', max(ingest_date))::DATE AS last_week
    FROM listing_history
    GROUP BY ml_num
),
listing_weeks AS (
    SELECT county, first_week, last_week,
        unnest((SELECT generate_series(min(first_week), max(last_week), INTERVAL 7 DAY) FROM spans))::DATE AS week_start
    FROM latest_rows JOIN spans USING (ml_num)
)
SELECT
    county,
    week_start,
    count(*) FILTER (first_week = week_start) AS n_new,
    count(*) FILTER (last_week = week_start - 7) AS n_gone,
    count(*) FILTER (week_start BETWEEN first_week AND last_week) AS n_active
FROM listing_weeks
GROUP BY county, week_start
