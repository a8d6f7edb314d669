-- The ten greatest relative price cuts of each town.
SELECT
    county,
    town,
    (row_number() OVER (PARTITION BY county, town ORDER BY cut_share DESC, ml_num))::INTEGER AS place,
    ml_num, address, original_lp, last_price, cut_share
FROM (
    SELECT * REPLACE (upper(town) AS town), (original_lp - last_price) / original_lp AS cut_share
    FROM latest_rows
    WHERE still_offered AND last_price > 0 AND last_price < original_lp
)
QUALIFY place <= 10
