-- uses: legacy_silver_transform
SELECT payment_method, count(transaction_id) AS total_transactions, sum(charge_amount)::DECIMAL(18, 2) AS total_revenue
FROM legacy_silver_transform
GROUP BY payment_method
