-- Every date from each site's first payment to its last, with that date's payments and revenue.
-- uses: payments
WITH dates AS (
    SELECT
        canonical_site_id,
        unnest(generate_series(min(payments.transaction_date), max(payments.transaction_date), INTERVAL 1 DAY))::DATE
            AS transaction_date
    FROM payments
    WHERE canonical_site_id IS NOT NULL
    GROUP BY canonical_site_id
)
SELECT
    canonical_site_id, transaction_date, count(provider) AS payments,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS revenue
FROM dates LEFT JOIN payments USING (canonical_site_id, transaction_date)
GROUP BY canonical_site_id, transaction_date
