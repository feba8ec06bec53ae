-- uses: legacy_silver_transform
WITH dated AS (
    SELECT *, entry_timestamp::DATE AS entry_date, strftime(entry_timestamp, '%Y-%m') AS month_label
    FROM legacy_silver_transform
), days AS (
    SELECT month_label, canonical_site_id, sum(charge_amount) AS revenue, count(transaction_id) AS transactions
    FROM dated
    GROUP BY month_label, canonical_site_id, entry_date
), profiles AS (
    SELECT
        month_label, canonical_site_id,
        max(revenue)::DECIMAL(18, 2) AS peak_daily_revenue,
        max(transactions) AS peak_daily_transactions,
        avg(revenue)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_daily_revenue,
        avg(transactions)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_daily_transactions
    FROM days
    GROUP BY month_label, canonical_site_id
), totals AS (
    SELECT
        month_label, canonical_site_id, site_name, city, capacity, provider,
        count(transaction_id) AS total_transactions,
        sum(charge_amount)::DECIMAL(18, 2) AS total_revenue,
        avg(charge_amount)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_charge_per_transaction,
        avg(duration_minutes)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_duration_minutes,
        100 / nullif(total_transactions, 0) AS pct_each,
        (pct_each * count(*) FILTER (payment_method = 'CASH'))::DECIMAL(28, 9)::DECIMAL(18, 1) AS cash_pct,
        (pct_each * count(*) FILTER (acquirer = 'AMEX'))::DECIMAL(28, 9)::DECIMAL(18, 1) AS amex_pct,
        (pct_each * count(discount_code))::DECIMAL(28, 9)::DECIMAL(18, 1) AS discounted_pct,
        count(DISTINCT entry_date) AS active_days
    FROM dated
    GROUP BY month_label, canonical_site_id, site_name, city, capacity, provider
)
SELECT * EXCLUDE (month_label, pct_each), month_label
FROM totals LEFT JOIN profiles USING (month_label, canonical_site_id)
