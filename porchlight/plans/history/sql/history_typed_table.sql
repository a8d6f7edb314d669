-- Every row with its numbers and flags read from the trimmed text.
WITH trimmed AS (
    SELECT
        ingest_date, ml_num, last_price, image_urls,
        regexp_replace(approx_unit_sqtf, '^[\pZ\s]+|[\pZ\s]+$', '', 'g') AS sqft,
        regexp_replace(
            COLUMNS(['style', 'bedrooms', 'full_baths', 'half_baths', 'year_built', 'taxes', 'monthly_maintenance',
                     'municipal_assessment', 'for_lease']),
            '^[\pZ\s]+|[\pZ\s]+$', '', 'g'
        )
    FROM listing_history
)
SELECT
    ingest_date, ml_num, last_price,
    if(style IN ('', 'empty', 'nan'), NULL, style) AS style,
    try_cast(
        regexp_extract(COLUMNS(['bedrooms', 'full_baths', 'half_baths', 'year_built']), '^[+-]?\d{1,18}$') AS BIGINT
    ),
    try_cast(regexp_extract(sqft, '^[+-]?\d{1,18}$') AS BIGINT) AS sqft,
    try_cast(
        regexp_extract(COLUMNS(['taxes', 'monthly_maintenance', 'municipal_assessment']), '^\d{1,12}(\.\d{1,2})?$')
        AS DECIMAL(14, 2)
    ),
    CASE for_lease WHEN 'Y' THEN true WHEN 'N' THEN false END AS for_lease,
    len(list_filter(string_split(image_urls, '||'), lambda url: url <> ''))::INTEGER AS n_photos
FROM trimmed
