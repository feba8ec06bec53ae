-- uses: payments, site_keys
SELECT
    provider, site_key,
    count(*) AS row_count,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
    min(transaction_time) AS first_seen,
    max(transaction_time) AS last_seen,
    (
        SELECT min(known.canonical_site_id) FROM site_keys AS known
        WHERE known.provider = payments.provider
            AND upper(trim(known.site_key, ' ')) = upper(trim(payments.site_key, ' '))
    ) AS likely_site_id
FROM payments
WHERE canonical_site_id IS NULL
GROUP BY provider, site_key
