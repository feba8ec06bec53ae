-- uses: legacy_silver_transform
SELECT
    coalesce(discount_code, 'NO_DISCOUNT') AS discount_label,
    product_id,
    count(transaction_id) AS transaction_count,
    sum(charge_amount)::DECIMAL(18, 2) AS revenue_collected,
    avg(charge_amount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_charge,
    avg(duration_minutes)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_duration_minutes,
    count(DISTINCT canonical_site_id) AS sites_used_at
FROM legacy_silver_transform
GROUP BY discount_label, product_id
