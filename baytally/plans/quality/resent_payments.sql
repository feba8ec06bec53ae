-- uses: conformed_rows
SELECT
    provider, strftime(transaction_time, '%Y-%m') AS month_label,
    count(DISTINCT sent) AS resent_payments,
    count(*) AS extra_rows,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS overstated_paid
FROM (FROM conformed_rows WHERE provider <> 'PARKTECH' QUALIFY row_number() OVER (PARTITION BY provider, sent) > 1)
GROUP BY provider, month_label
