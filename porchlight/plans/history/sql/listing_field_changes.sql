-- Fields that differ between the kept rows of a listing's successive dates.
WITH texts AS (
    SELECT ml_num AS listing, ingest_date AS day, COLUMNS(* EXCLUDE (ingest_date, days_on_mkt, n_rows))::VARCHAR
    FROM daily_rows
)
SELECT
    listing AS ml_num,
    day AS ingest_date,
    field,
    lag(day) OVER timeline AS previous_date,
    lag(new_value) OVER timeline AS old_value,
    new_value
FROM texts UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (listing, day))))
WINDOW timeline AS (PARTITION BY listing, field ORDER BY day)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
