-- Kaplan-Meier estimates of days on the market by county.
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY county ORDER BY duration) AS survival
FROM (
    SELECT
        county,
        days_on_mkt AS duration,
        (sum(count(*)) OVER (PARTITION BY county ORDER BY days_on_mkt DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (NOT still_offered) AS n_ended,
        count(*) FILTER (still_offered) AS n_censored
    FROM latest_rows
    WHERE days_on_mkt >= 0
    GROUP BY county, days_on_mkt
)
