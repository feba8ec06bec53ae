-- uses: payments
SELECT
    coalesce(discount_code, 'NO_DISCOUNT') AS discount_label,
    product_id,
    count(transaction_id) AS transaction_count,
    sum(gross_charge)::DECIMAL(18, 2) AS gross_value_before_discount,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discount_gross,
    sum(discounted_gross)::DECIMAL(18, 2) AS total_discounted_gross,
    sum(vat_amount)::DECIMAL(18, 2) AS vat_collected,
    sum(net_amount_paid)::DECIMAL(18, 2) AS net_revenue_collected,
    sum(amount_paid)::DECIMAL(18, 2) AS gross_revenue_collected,
    avg(amount_paid)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_amount_paid,
    count(DISTINCT canonical_site_id) AS sites_used_at,
    (100 * total_discount_gross / nullif(gross_value_before_discount, 0))::DECIMAL(28, 9)::DECIMAL(18, 1)
        AS discount_pct_of_gross
FROM payments
GROUP BY discount_label, product_id
