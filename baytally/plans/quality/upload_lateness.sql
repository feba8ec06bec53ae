-- uses: payments
WITH waits AS (
    SELECT
        provider,
        [hours FOR hours IN [2, 24, 48, 168, 720] IF _ingested_at <= transaction_time + to_hours(hours)][1]
            AS within_hours,
        count(*) AS payments,
        coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS amount_paid
    FROM payments
    WHERE transaction_time IS NOT NULL
    GROUP BY provider, within_hours
)
SELECT
    *,
    (
        100 * sum(amount_paid) OVER (PARTITION BY provider ORDER BY within_hours NULLS LAST)
        / nullif(sum(amount_paid) OVER (PARTITION BY provider), 0)
    )::DECIMAL(28, 9)::DECIMAL(18, 2) AS amount_complete_pct
FROM waits
