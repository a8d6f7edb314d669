-- Copies and conflicting rows on every date of the table's span.
WITH calendar AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM listing_history
),
listings AS (
    SELECT ingest_date, ml_num, sum(n) AS n_stored, count(*) AS n_different
    FROM (SELECT *, count(*) AS n FROM listing_history GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    ingest_date,
    coalesce(sum(n_stored), 0)::BIGINT AS n_rows,
    coalesce(sum(n_stored - n_different), 0)::BIGINT AS n_copies,
    count(*) FILTER (ml_num <> '') AS n_listings,
    count(*) FILTER (ml_num <> '' AND n_different > 1) AS n_conflicts,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN 4 * n_copies > n_rows THEN 'rerun' ELSE 'ok' END AS status
FROM calendar LEFT JOIN listings USING (ingest_date)
GROUP BY ingest_date
