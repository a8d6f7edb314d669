-- Each listing's span of sightings and its price moves.
SELECT
    ml_num,
    min(ingest_date) AS first_seen,
    max(ingest_date) AS last_seen,
    count(*) AS days_seen,
    first(price ORDER BY ingest_date) AS first_price,
    last(price ORDER BY ingest_date) AS final_price,
    count(*) FILTER (price < old_price) AS n_cuts,
    count(*) FILTER (price > old_price) AS n_raises,
    coalesce(max(ingest_date - previous_date - 1), 0)::INTEGER AS longest_gap,
    (SELECT max(ingest_date) FROM listing_history) - last_seen <= 13 AS active
FROM price_steps
GROUP BY ml_num
