-- The listed ids of each scan, numbered by page and position.
SELECT scan_id, row_number() OVER (PARTITION BY scan_id ORDER BY page_no, pos) - 1 AS seq, mailbox, page_no, id
FROM listed_ids
