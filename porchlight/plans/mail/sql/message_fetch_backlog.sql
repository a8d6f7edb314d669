-- Listed ids without a readable message in their own mailbox.
SELECT mailbox, id, reason, count(DISTINCT scan_id) AS n_scans, min(listed_at) AS first_listed_at
FROM (
    SELECT
        listed_ids.*,
        CASE
            WHEN received_at IS NULL THEN 'missing'
            WHEN raw IS NULL THEN 'null_raw'
            WHEN raw = '' OR NOT regexp_full_match(raw, '([\w-]{4})*([\w-]{2}(==)?|[\w-]{3}=?)?') THEN 'bad_encoding'
        END AS reason
    FROM listed_ids LEFT JOIN raw_messages USING (mailbox, id)
)
WHERE reason IS NOT NULL
GROUP BY mailbox, id, reason
