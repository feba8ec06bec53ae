-- uses: legacy_silver_transform
SELECT
    entry_timestamp::DATE AS transaction_date, psp, acquirer,
    count(transaction_id) AS transaction_count,
    sum(charge_amount)::DECIMAL(18, 2) AS total_revenue,
    avg(charge_amount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_charge,
    count(DISTINCT canonical_site_id) AS sites_count
FROM legacy_silver_transform
GROUP BY transaction_date, psp, acquirer
