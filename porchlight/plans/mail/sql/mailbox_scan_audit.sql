-- Each scan's counts, and whether its pages form one sound chain.
WITH pages AS (
    SELECT
        *,
        answer IS NULL OR json_extract_string(answer, '$.error') IS NOT NULL AS bad,
        json_extract_string(answer, '$.nextPageToken') AS next_token,
        lag(next_token) OVER (PARTITION BY scan_id ORDER BY page_no) AS offered
    FROM result_pages
)
SELECT
    scan_id,
    arg_min(mailbox, page_no) AS mailbox,
    count(*) AS n_pages,
    count(*) FILTER (bad) AS n_bad_pages,
    (SELECT count(*) FROM listed_ids WHERE listed_ids.scan_id = pages.scan_id) AS n_messages,
    (SELECT count(DISTINCT id) FROM listed_ids WHERE listed_ids.scan_id = pages.scan_id) AS n_distinct,
    n_bad_pages = 0 AND min(page_no) = 0 AND max(page_no) = n_pages - 1
        AND bool_and(if(page_no = 0, page_token IS NULL, coalesce(page_token = offered, false)))
        AND arg_max(next_token IS NULL, page_no) AS complete
FROM pages
GROUP BY scan_id
