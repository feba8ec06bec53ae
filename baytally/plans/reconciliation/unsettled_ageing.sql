-- uses: payments
SELECT
    acquirer,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS open_payments,
    sum(amount_paid)::DECIMAL(18, 2) AS open_amount,
    min(transaction_date) AS oldest_date
FROM (SELECT *, DATE '2026-03-31' - transaction_date AS age FROM payments) AS payment
WHERE amount_paid > 0 AND acquirer IS DISTINCT FROM 'N/A' AND age >= 0 AND NOT EXISTS (
    SELECT 1 FROM settlement_lines AS line
    WHERE line.psp_reference = payment.psp_reference AND line_type = 'SALE' AND settlement_date <= '2026-03-31'
)
GROUP BY acquirer, age_band
