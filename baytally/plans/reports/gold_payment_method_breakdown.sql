-- uses: payments
SELECT
    canonical_site_id, site_name, site_type, provider, payment_method,
    count(transaction_id) AS transaction_count,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
    sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid,
    avg(amount_paid)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_amount_paid,
    (100 * transaction_count / nullif(max(at_site), 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS pct_of_site_transactions
FROM payments
LEFT JOIN (
    SELECT canonical_site_id, count(transaction_id) AS at_site FROM payments GROUP BY 1
) USING (canonical_site_id)
GROUP BY canonical_site_id, site_name, site_type, provider, payment_method
