-- The scorecard of each site for every calendar month, and for the whole input under the label 'all'.
-- uses: payments
WITH periods AS (
    FROM payments UNION ALL SELECT * REPLACE ('all' AS month_label) FROM payments
), days AS (
    SELECT month_label, canonical_site_id, sum(amount_paid) AS revenue, count(transaction_id) AS transactions
    FROM periods
    WHERE transaction_date IS NOT NULL
    GROUP BY month_label, canonical_site_id, transaction_date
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
        month_label, canonical_site_id, site_name, city, capacity, site_type, provider,
        count(transaction_id) AS total_transactions,
        sum(gross_charge)::DECIMAL(18, 2) AS total_gross_charge,
        sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
        sum(vat_amount)::DECIMAL(18, 2) AS total_vat,
        sum(net_amount_paid)::DECIMAL(18, 2) AS total_net_paid,
        sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
        avg(gross_charge)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_gross_charge,
        avg(stay_minutes)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_duration_minutes,
        100 / nullif(total_transactions, 0) AS pct_each,
        (pct_each * count(*) FILTER (payment_method = 'CASH'))::DECIMAL(28, 9)::DECIMAL(18, 1) AS cash_pct,
        (pct_each * count(*) FILTER (acquirer = 'AMEX'))::DECIMAL(28, 9)::DECIMAL(18, 1) AS amex_pct,
        (pct_each * count(discount_code))::DECIMAL(28, 9)::DECIMAL(18, 1) AS discounted_pct,
        (pct_each * count(vrm))::DECIMAL(28, 9)::DECIMAL(18, 1) AS vrm_capture_pct,
        count(DISTINCT transaction_date) AS active_days
    FROM periods
    GROUP BY month_label, canonical_site_id, site_name, city, capacity, site_type, provider
)
SELECT * EXCLUDE (month_label, pct_each), month_label
FROM totals LEFT JOIN profiles USING (month_label, canonical_site_id)
