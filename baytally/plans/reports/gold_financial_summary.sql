-- uses: payments
SELECT
    provider, psp,
    count(transaction_id) AS transaction_count,
    sum(gross_charge)::DECIMAL(18, 2) AS total_gross_charge,
    sum(net_charge)::DECIMAL(18, 2) AS total_net_charge,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discount_gross,
    sum(discounted_gross)::DECIMAL(18, 2) AS total_discounted_gross,
    sum(vat_amount)::DECIMAL(18, 2) AS total_vat_collected,
    sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid,
    sum(amount_paid)::DECIMAL(18, 2) AS total_gross_paid,
    (100 * total_vat_collected / nullif(total_net_paid, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS effective_vat_rate_pct
FROM payments
GROUP BY provider, psp
