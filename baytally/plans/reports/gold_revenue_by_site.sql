-- uses: payments
SELECT
    transaction_date, canonical_site_id, site_name, city, capacity, site_type, provider,
    count(transaction_id) AS transaction_count,
    sum(gross_charge)::DECIMAL(18, 2) AS total_gross_charge,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(discounted_gross)::DECIMAL(18, 2) AS total_discounted_gross,
    sum(vat_amount)::DECIMAL(18, 2) AS total_vat,
    sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
    avg(gross_charge)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_gross_charge,
    avg(stay_minutes)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_duration_minutes,
    count(*) FILTER (amount_paid = 0) AS free_transactions,
    count(discount_code) AS discounted_transactions,
    count(*) FILTER (payment_method = 'CASH') AS cash_transactions,
    count(DISTINCT vrm) AS unique_vrms,
    (100 * transaction_count / nullif(capacity, 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS occupancy_rate_pct
FROM payments
GROUP BY transaction_date, canonical_site_id, site_name, city, capacity, site_type, provider
