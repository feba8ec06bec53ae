-- uses: payments
SELECT
    provider,
    sum(gross_charge)::DECIMAL(18, 2) AS total_gross,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(vat_amount)::DECIMAL(18, 2) AS total_vat,
    sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid,
    sum(amount_paid)::DECIMAL(18, 2) AS total_paid,
    (100 * total_vat / nullif(total_net_paid, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS effective_vat_rate_pct,
    (effective_vat_rate_pct BETWEEN 19.95 AND 20.05) IS TRUE AS vat_rate_ok
FROM payments
GROUP BY provider
