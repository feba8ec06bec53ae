-- uses: gold_revenue_by_acquirer
WITH expected AS (
    SELECT * FROM gold_revenue_by_acquirer WHERE acquirer IS DISTINCT FROM 'N/A'
), settled AS (
    SELECT transaction_date, psp, acquirer, count(*) AS lines, sum(amount) AS amount, sum(fee) AS fee
    FROM settlement_lines
    GROUP BY transaction_date, psp, acquirer
)
SELECT
    coalesce(expected.transaction_date, settled.transaction_date) AS transaction_date,
    coalesce(expected.psp, settled.psp) AS psp,
    coalesce(expected.acquirer, settled.acquirer) AS acquirer,
    coalesce(transaction_count, 0) AS expected_transactions,
    coalesce(total_amount_paid, 0) AS expected_amount,
    coalesce(lines, 0) AS settled_lines,
    coalesce(amount, 0)::DECIMAL(18, 2) AS settled_amount,
    coalesce(fee, 0)::DECIMAL(18, 2) AS fees,
    settled_amount - expected_amount AS difference,
    CASE
        WHEN lines IS NULL THEN 'NOT_SETTLED'
        WHEN transaction_count IS NULL THEN 'NOT_EXPECTED'
        WHEN difference = 0 THEN 'BALANCED'
        ELSE 'DIFFERS'
    END AS status
FROM expected
FULL JOIN settled
    ON expected.transaction_date IS NOT DISTINCT FROM settled.transaction_date
    AND expected.psp IS NOT DISTINCT FROM settled.psp
    AND expected.acquirer IS NOT DISTINCT FROM settled.acquirer
