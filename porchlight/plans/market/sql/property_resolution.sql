-- Homes as the transitive closure of shared addresses and tax numbers.
WITH RECURSIVE normalised AS (
    SELECT ml_num, county, days_on_mkt,
        coalesce(regexp_replace(trim(regexp_replace(
            replace(upper(COLUMNS(['town', 'address', 'unit_num', 'tax_condo_num'])), '.', ''), '[\pZ\s]+', ' ', 'g'
        )), '^(EMPTY|NAN)$', ''), '')
    FROM latest_rows
),
links AS (
    SELECT a.ml_num AS source, b.ml_num AS target
    FROM normalised AS a JOIN normalised AS b USING (county, town, address, unit_num) WHERE address <> ''
    UNION
    SELECT a.ml_num, b.ml_num
    FROM normalised AS a JOIN normalised AS b USING (county, tax_condo_num) WHERE tax_condo_num <> ''
),
reached AS (
    SELECT ml_num, ml_num AS other FROM normalised
    UNION
    SELECT ml_num, target FROM reached JOIN links ON other = source
)
SELECT
    ml_num,
    property_id,
    count(*) OVER home AS n_listings,
    (sum(greatest(days_on_mkt, 0)) OVER home)::BIGINT AS total_days
FROM normalised JOIN (SELECT ml_num, min(other) AS property_id FROM reached GROUP BY ml_num) USING (ml_num)
WINDOW home AS (PARTITION BY property_id)
