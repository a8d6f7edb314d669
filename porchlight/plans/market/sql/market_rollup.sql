-- Totals of the latest rows at four levels of detail.
SELECT
    (3 - bit_count(grouping(county, town, style)))::INTEGER AS level,
    coalesce(county, 'ALL') AS county,
    coalesce(town, 'ALL') AS town,
    coalesce(style, 'ALL') AS style,
    count(*) AS n_listings,
    avg(last_price) AS mean_price,
    median(last_price) AS median_price,
    sum(last_price) FILTER (sqft > 0) / sum(sqft) AS price_per_sqft
FROM (SELECT * REPLACE (upper(town) AS town, coalesce(style, 'empty') AS style) FROM latest_rows WHERE last_price > 0)
GROUP BY ROLLUP (county, town, style)
HAVING count(*) > 0
