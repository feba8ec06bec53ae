-- uses: payments
SELECT
    canonical_site_id,
    count(*) AS line_count,
    coalesce(sum(amount) FILTER (line_type = 'SALE'), 0)::DECIMAL(18, 2) AS sales,
    coalesce(sum(amount) FILTER (line_type = 'REFUND'), 0)::DECIMAL(18, 2) AS refunds,
    coalesce(sum(amount) FILTER (line_type = 'CHARGEBACK'), 0)::DECIMAL(18, 2) AS chargebacks,
    coalesce(sum(fee), 0)::DECIMAL(18, 2) AS fees,
    (100 * fees / nullif(sales, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS fee_pct_of_sales
FROM settlement_lines
LEFT JOIN (
    SELECT psp_reference, any_value(payments.canonical_site_id) AS canonical_site_id
    FROM payments
    WHERE psp_reference <> 'N/A'
    GROUP BY psp_reference
    HAVING count(DISTINCT payments.canonical_site_id) = 1
) USING (psp_reference)
GROUP BY canonical_site_id
