-- uses: legacy_silver_transform
SELECT
    entry_timestamp::DATE AS transaction_date, canonical_site_id, site_name, city, capacity, provider,
    count(transaction_id) AS transaction_count,
    sum(charge_amount)::DECIMAL(18, 2) AS total_revenue,
    avg(charge_amount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_charge,
    avg(duration_minutes)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_duration_minutes,
    count(*) FILTER (charge_amount = 0) AS free_transactions,
    count(discount_code) AS discounted_transactions,
    count(*) FILTER (payment_method = 'CASH') AS cash_transactions,
    (100 * transaction_count / nullif(capacity, 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS occupancy_rate_pct
FROM legacy_silver_transform
GROUP BY transaction_date, canonical_site_id, site_name, city, capacity, provider
