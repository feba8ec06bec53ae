-- uses: legacy_monthly_summary
SELECT
    month_label,
    row_number() OVER (
        PARTITION BY month_label ORDER BY total_revenue DESC NULLS LAST, canonical_site_id NULLS LAST, provider
    )::INTEGER AS site_rank,
    canonical_site_id, site_name, provider, total_transactions, total_revenue, avg_charge_per_transaction,
    avg_duration_minutes
FROM legacy_monthly_summary
WHERE month_label IS NOT NULL
QUALIFY site_rank <= 5
