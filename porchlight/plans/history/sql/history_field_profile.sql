-- Nulls, blanks, different values and the commonest value of each text column by month.
WITH texts AS (
    SELECT
        date_trunc('month', ingest_date)::DATE AS month_start,
        * EXCLUDE (ingest_date, last_price, original_lp, days_on_mkt)
    FROM listing_history
),
counts AS (
    SELECT month_start, field, regexp_replace(text, '^[\pZ\s]+|[\pZ\s]+$', '', 'g') AS value, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (month_start))))
    GROUP BY ALL
)
SELECT
    month_start,
    field,
    sum(n)::BIGINT AS n_rows,
    sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
    sum(if(blank, n, 0))::BIGINT AS n_blank,
    count(*) FILTER (NOT blank) AS n_distinct,
    first(value ORDER BY n DESC, value) FILTER (NOT blank) AS top_value,
    max(if(NOT blank, n, 0)) AS top_count
FROM (SELECT *, value IN ('', 'empty', 'nan') AS blank FROM counts)
GROUP BY month_start, field
