-- uses: payments
SELECT
    transaction_date, psp, acquirer,
    count(transaction_id) AS transaction_count,
    sum(gross_charge)::DECIMAL(18, 2) AS total_gross_charge,
    sum(vat_amount)::DECIMAL(18, 2) AS total_vat,
    sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
    avg(amount_paid)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_amount_paid,
    count(DISTINCT canonical_site_id) AS sites_count
FROM payments
GROUP BY transaction_date, psp, acquirer
