-- Runs of equal day prices, each valid until the next begins.
SELECT
    ml_num,
    version_no,
    price,
    min(ingest_date) AS valid_from,
    lead(min(ingest_date)) OVER (PARTITION BY ml_num ORDER BY version_no) AS valid_to,
    max(ingest_date) AS last_seen,
    count(*) AS days_seen
FROM (
    SELECT
        *,
        (count_if(price IS DISTINCT FROM old_price) OVER (PARTITION BY ml_num ORDER BY ingest_date))::INTEGER
            AS version_no
    FROM price_steps
)
GROUP BY ml_num, version_no, price
