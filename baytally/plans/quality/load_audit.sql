-- uses: conformed_rows
SELECT
    provider, _source_file AS source_file, _ingested_at AS received_at,
    count(*) AS row_count,
    min(transaction_time) AS earliest_payment,
    max(transaction_time) AS latest_payment,
    count(*) FILTER (transaction_time IS NULL) AS undated_rows,
    count(*) FILTER (_ingested_at > transaction_time + INTERVAL 48 HOUR) AS late_rows
FROM conformed_rows
GROUP BY provider, source_file, received_at
