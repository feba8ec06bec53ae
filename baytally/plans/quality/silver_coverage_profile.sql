-- uses: payments
SELECT
    CASE
        WHEN grouping(payment_type) = 0 THEN 'site_type_payment_type'
        WHEN grouping(site_type) = 0 THEN 'site_type'
        WHEN grouping(provider) = 0 THEN 'provider'
        WHEN grouping(acquirer) = 0 THEN 'acquirer'
        ELSE 'all'
    END AS breakdown,
    site_type, payment_type, provider, acquirer,
    count(*) AS row_count,
    min(transaction_date) AS earliest,
    max(transaction_date) AS latest
FROM payments
GROUP BY GROUPING SETS ((), (site_type), (site_type, payment_type), (provider), (acquirer))
