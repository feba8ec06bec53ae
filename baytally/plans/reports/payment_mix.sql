-- uses: payments
SELECT
    payment_method,
    count(transaction_id) AS total_transactions,
    sum(amount_paid)::DECIMAL(18, 2) AS total_gross_paid,
    sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid
FROM payments
GROUP BY payment_method
