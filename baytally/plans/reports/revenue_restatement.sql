-- uses: conformed_rows
WITH at_close AS (
    SELECT * FROM conformed_rows
    WHERE _ingested_at < '2026-03-01'
    QUALIFY provider <> 'PARKTECH' OR row_number() OVER (PARTITION BY provider, transaction_id ORDER BY place) = 1
), versions AS (
    SELECT *, 0 AS version FROM at_close
    UNION ALL SELECT *, 1 FROM conformed_rows WHERE coalesce(place, 1) = 1
)
SELECT
    transaction_date, canonical_site_id,
    count(transaction_id) FILTER (version = 0) AS transactions_before,
    count(transaction_id) FILTER (version = 1) AS transactions_after,
    coalesce(sum(amount_paid) FILTER (version = 0), 0)::DECIMAL(18, 2) AS paid_before,
    coalesce(sum(amount_paid) FILTER (version = 1), 0)::DECIMAL(18, 2) AS paid_after,
    paid_after - paid_before AS paid_change
FROM versions
WHERE transaction_time < '2026-03-01'
GROUP BY transaction_date, canonical_site_id
HAVING paid_change <> 0 OR transactions_before <> transactions_after
