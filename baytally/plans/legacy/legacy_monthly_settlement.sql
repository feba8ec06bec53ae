-- uses: legacy_silver_transform
SELECT
    strftime(entry_timestamp, '%Y-%m') AS month_label, acquirer, psp,
    sum(charge_amount)::DECIMAL(18, 2) AS monthly_revenue,
    count(transaction_id) AS monthly_transactions
FROM legacy_silver_transform
GROUP BY month_label, acquirer, psp
