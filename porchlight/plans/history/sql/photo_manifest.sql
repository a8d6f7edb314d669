-- Each photo URL with the dates and listings that hold it.
SELECT
    photo_url,
    min(ingest_date) AS first_seen,
    max(ingest_date) AS last_seen,
    count(DISTINCT listing) AS n_listings,
    min(listing) AS ml_num
FROM (
    SELECT ingest_date, nullif(ml_num, '') AS listing, unnest(string_split(image_urls, '||')) AS photo_url
    FROM listing_history
)
WHERE photo_url <> ''
GROUP BY photo_url
