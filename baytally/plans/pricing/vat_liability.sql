-- uses: payments
SELECT
    date_trunc('quarter', transaction_time)::DATE AS quarter_start,
    count(*) AS row_count,
    count(*) FILTER (vat_amount IS NULL) AS unknown_vat_rows,
    sum(amount_paid)::DECIMAL(18, 2) AS gross_paid,
    sum(net_amount_paid)::DECIMAL(18, 2) AS net_paid,
    sum(vat_amount)::DECIMAL(18, 2) AS vat_due,
    (gross_paid / 6)::DECIMAL(28, 5)::DECIMAL(18, 2) AS vat_on_total,
    vat_due - vat_on_total AS difference
FROM payments
GROUP BY quarter_start
