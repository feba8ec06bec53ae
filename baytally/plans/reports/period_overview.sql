-- uses: gold_monthly_summary
SELECT
    month_label,
    * EXCLUDE (
        month_label, city, capacity, avg_gross_charge, avg_duration_minutes, active_days, peak_daily_transactions,
        avg_daily_transactions
    )
FROM gold_monthly_summary
