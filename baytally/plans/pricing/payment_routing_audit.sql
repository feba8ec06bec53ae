-- uses: payments
SELECT
    provider, payments.psp, acquirer,
    if(payment_method = 'CASH', 'N/A', route.psp) AS expected_psp,
    CASE WHEN payment_method = 'CASH' THEN 'N/A' WHEN card_scheme = 'AMEX' THEN amex_acquirer ELSE default_acquirer END
        AS expected_acquirer,
    payments.psp IS DISTINCT FROM expected_psp OR acquirer IS DISTINCT FROM expected_acquirer AS misrouted,
    count(*) AS row_count,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid
FROM payments LEFT JOIN payment_routes AS route USING (provider)
GROUP BY ALL
