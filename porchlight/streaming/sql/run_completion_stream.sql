-- Each run's earliest report within ten minutes of its portal page.
SELECT
    portal.run_id,
    page_id,
    (epoch_us(report.fetched_at) - epoch_us(portal.fetched_at)) // 1000000 AS wait_seconds,
    if(page_id IS NULL, 'timed_out', 'done') AS status
FROM portal_pages AS portal
LEFT JOIN report_pages AS report
    ON report.run_id = portal.run_id
    AND epoch_us(report.fetched_at) - epoch_us(portal.fetched_at) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (PARTITION BY portal.run_id ORDER BY report.fetched_at, page_id) = 1
