-- uses: gold_monthly_summary
SELECT
    month_label,
    row_number() OVER (
        PARTITION BY month_label ORDER BY total_gross_charge DESC NULLS LAST, canonical_site_id NULLS LAST, provider
    )::INTEGER AS site_rank,
    canonical_site_id, site_name, site_type, provider, total_transactions, total_gross_charge, total_discounts,
    total_vat, total_net_paid, avg_gross_charge, vrm_capture_pct
FROM gold_monthly_summary
WHERE month_label IS NOT NULL
QUALIFY site_rank <= 5
