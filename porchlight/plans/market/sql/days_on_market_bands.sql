-- Each county's listings in 30-day bands of market age.
SELECT
    county,
    least(days_on_mkt // 30 * 30, 180)::INTEGER AS band_start,
    count(*) AS n_listings,
    count(*) / sum(count(*)) OVER (PARTITION BY county) AS county_share,
    avg((last_price < original_lp)::INTEGER) AS reduced_share,
    median(last_price / original_lp) AS median_ratio
FROM latest_rows
WHERE last_price > 0 AND original_lp > 0 AND days_on_mkt >= 0
GROUP BY county, band_start
