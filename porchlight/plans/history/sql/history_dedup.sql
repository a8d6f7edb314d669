-- The kept row of each listing and date, with the cell fields (columns 14 to 59) as one list.
SELECT
    ingest_date, bedrooms, full_baths, half_baths, master_bath, for_lease, tax_condo_num,
    taxes, approx_lot_dimensions, sewer, water_source, style, sub_style,
    texts[14:59] AS cell_fields,
    last_price, ml_num, address, town, zipcode, county, county_locale, areacode, direct, original_lp, days_on_mkt,
    image_urls, n_rows
FROM (SELECT *, list_value(unpack(COLUMNS(*)::VARCHAR)) AS texts FROM daily_rows)
