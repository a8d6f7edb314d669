-- Each listing's latest row in the 14 days up to each month's end.
WITH month_ends AS (
    SELECT day AS as_of
    FROM (
        SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS day
        FROM listing_history
    )
    WHERE day = last_day(day)
)
SELECT as_of, ml_num, ingest_date AS last_seen, county, town, last_price, days_on_mkt
FROM month_ends JOIN daily_rows ON ingest_date BETWEEN as_of - 13 AND as_of
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY as_of, ml_num)
