-- The prices, the rate and the amount charged are the provider's columns 11, 14, 15 and 17.
-- uses: conformed_rows
SELECT
    sent[11] AS charge_text, sent[14] AS discounted_text, sent[15] AS vat_rate_text, sent[17] AS paid_text,
    gross_charge, discount_amount, vat_rate, net_amount_paid, amount_paid, site_type, paid_duration_minutes,
    count(*) AS row_count
FROM conformed_rows
WHERE provider = 'EASYENTRY'
GROUP BY ALL
