-- Every report must carry all transactions and all money.
-- uses: legacy_revenue_by_site, legacy_revenue_by_acquirer, legacy_payment_breakdown
-- uses: legacy_discount_analysis, legacy_monthly_summary
SELECT
    *,
    (SELECT count(transaction_id) FROM legacy_silver_transform) AS transactions,
    (SELECT coalesce(sum(charge_amount), 0)::DECIMAL(18, 2) FROM legacy_silver_transform) AS revenue
FROM (
    SELECT 'legacy_revenue_by_site' AS table_name, count(*) AS row_count FROM legacy_revenue_by_site
    UNION ALL SELECT 'legacy_revenue_by_acquirer', count(*) FROM legacy_revenue_by_acquirer
    UNION ALL SELECT 'legacy_payment_breakdown', count(*) FROM legacy_payment_breakdown
    UNION ALL SELECT 'legacy_discount_analysis', count(*) FROM legacy_discount_analysis
    UNION ALL SELECT 'legacy_monthly_summary', count(*) FROM legacy_monthly_summary
)
