-- uses: payments
WITH paid AS (
    SELECT psp_reference, count(*) AS payment_rows, sum(amount_paid)::DECIMAL(18, 2) AS paid_amount
    FROM payments
    GROUP BY psp_reference
), settled AS (
    SELECT
        psp_reference, count(*) AS lines, sum(amount)::DECIMAL(18, 2) AS settled_amount,
        max(settlement_date) AS last_settlement_date
    FROM settlement_lines
    GROUP BY psp_reference
)
SELECT
    psp_reference, coalesce(payment_rows, 0) AS payments, paid_amount, coalesce(lines, 0) AS settled_lines,
    settled_amount, settled_amount - paid_amount AS difference, last_settlement_date,
    CASE
        WHEN payment_rows IS NULL THEN 'NO_PAYMENT'
        WHEN paid_amount IS NULL THEN 'AMOUNT_UNKNOWN'
        WHEN lines IS NULL AND paid_amount = 0 THEN 'NOTHING_DUE'
        WHEN lines IS NULL THEN 'UNSETTLED'
        WHEN abs(difference) <= 0.01 THEN 'MATCHED'
        ELSE 'AMOUNT_DIFFERS'
    END AS status
FROM paid FULL JOIN settled USING (psp_reference)
WHERE psp_reference NOT IN ('', 'N/A')
