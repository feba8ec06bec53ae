-- uses: payments
SELECT
    month_label, acquirer, psp,
    sum(gross_charge)::DECIMAL(18, 2) AS monthly_gross,
    sum(vat_amount)::DECIMAL(18, 2) AS monthly_vat,
    sum(net_amount_paid)::DECIMAL(18, 2) AS monthly_net,
    sum(amount_paid)::DECIMAL(18, 2) AS monthly_gross_paid,
    count(transaction_id) AS monthly_transactions
FROM payments
GROUP BY month_label, acquirer, psp
