-- uses: legacy_monthly_summary
SELECT
    month_label,
    * EXCLUDE (
        month_label, city, capacity, avg_charge_per_transaction, avg_duration_minutes, active_days,
        peak_daily_transactions, avg_daily_transactions
    )
FROM legacy_monthly_summary
