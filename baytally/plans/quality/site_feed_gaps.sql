-- uses: payments
SELECT
    canonical_site_id,
    lag(transaction_date) OVER (PARTITION BY canonical_site_id ORDER BY transaction_date) + 1 AS gap_start,
    transaction_date - 1 AS gap_end,
    (gap_end - gap_start + 1)::INTEGER AS missing_days
FROM payments
WHERE canonical_site_id IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY missing_days > 0
