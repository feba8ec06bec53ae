-- Every report must carry all transactions and all money.
-- uses: gold_revenue_by_site, gold_revenue_by_acquirer, gold_payment_method_breakdown
-- uses: gold_discount_analysis, gold_financial_summary, gold_monthly_summary
SELECT
    *,
    (SELECT count(transaction_id) FROM payments) AS transactions,
    (SELECT coalesce(sum(payments.amount_paid), 0)::DECIMAL(18, 2) FROM payments) AS amount_paid
FROM (
    SELECT 'gold_revenue_by_site' AS table_name, count(*) AS row_count FROM gold_revenue_by_site
    UNION ALL SELECT 'gold_revenue_by_acquirer', count(*) FROM gold_revenue_by_acquirer
    UNION ALL SELECT 'gold_payment_method_breakdown', count(*) FROM gold_payment_method_breakdown
    UNION ALL SELECT 'gold_discount_analysis', count(*) FROM gold_discount_analysis
    UNION ALL SELECT 'gold_financial_summary', count(*) FROM gold_financial_summary
    UNION ALL SELECT 'gold_monthly_summary', count(*) FROM gold_monthly_summary
)
