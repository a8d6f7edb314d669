-- Each date's rows, and how many of them break each rule.
WITH flagged AS (
    SELECT
        ingest_date,
        ml_num = '' AS blank_number,
        last_price < 1 OR original_lp < 1 OR last_price > 5 * original_lp OR original_lp > 5 * last_price AS bad_price,
        days_on_mkt < 0 AS bad_days,
        NOT regexp_full_match(zipcode, '\d{5}(-\d{4})?') AS bad_zip,
        len(list_filter(texts, lambda text: contains(text, 'empty') AND text <> 'empty')) > 0 AS glued,
        len(list_filter(texts, lambda text: text IS NULL OR text = 'nan')) > 0 AS has_null
    FROM (SELECT *, list_value(unpack(COLUMNS(*)::VARCHAR)) AS texts FROM listing_history)
)
SELECT
    ingest_date,
    count(*) AS n_rows,
    count(*) FILTER (blank_number) AS n_blank_number,
    count(*) FILTER (bad_price) AS n_bad_price,
    count(*) FILTER (bad_days) AS n_bad_days,
    count(*) FILTER (bad_zip) AS n_bad_zip,
    count(*) FILTER (glued) AS n_glued,
    count(*) FILTER (has_null) AS n_null,
    count(*) FILTER (blank_number OR bad_price OR bad_days OR bad_zip OR glued OR has_null) AS n_failed
FROM flagged
GROUP BY ingest_date
