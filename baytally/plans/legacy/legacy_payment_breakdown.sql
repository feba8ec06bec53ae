-- uses: legacy_silver_transform
SELECT
    canonical_site_id, site_name, provider, payment_method,
    count(transaction_id) AS transaction_count,
    sum(charge_amount)::DECIMAL(18, 2) AS total_revenue,
    avg(charge_amount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_charge,
    (100 * transaction_count / nullif(max(at_site), 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS pct_of_site_transactions
FROM legacy_silver_transform
LEFT JOIN (
    SELECT canonical_site_id, count(transaction_id) AS at_site FROM legacy_silver_transform GROUP BY 1
) USING (canonical_site_id)
GROUP BY canonical_site_id, site_name, provider, payment_method
