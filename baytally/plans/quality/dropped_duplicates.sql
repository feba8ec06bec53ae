-- The entry is the fifth column that the provider sends.
-- uses: parktech_rows
SELECT
    dropped.transaction_id, dropped.site_key AS site_id, dropped.sent[5] AS entry_text, kept.sent[5] AS kept_entry_text,
    dropped.sent IS NOT DISTINCT FROM kept.sent AS is_repeat,
    dropped.amount_paid, dropped._source_file AS source_file, dropped._ingested_at AS received_at
FROM parktech_rows AS dropped
JOIN parktech_rows AS kept ON kept.transaction_id IS NOT DISTINCT FROM dropped.transaction_id
WHERE dropped.place > 1 AND kept.place = 1
