-- Each mailbox's unread messages, newest first.
SELECT
    mailbox,
    id,
    row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, id) - 1 AS seq,
    count(*) OVER (PARTITION BY mailbox) AS n_matches,
    received_at,
    snippet
FROM (SELECT DISTINCT * FROM raw_messages WHERE list_contains(label_ids, 'UNREAD'))
