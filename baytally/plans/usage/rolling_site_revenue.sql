-- uses: site_calendars
SELECT
    canonical_site_id, transaction_date, revenue,
    sum(revenue) OVER (by_date ROWS 6 PRECEDING)::DECIMAL(18, 2) AS revenue_7d,
    sum(revenue) OVER (
        PARTITION BY canonical_site_id, date_trunc('month', transaction_date) ORDER BY transaction_date
    )::DECIMAL(18, 2) AS revenue_month_to_date,
    revenue - lag(revenue, 7) OVER by_date AS change_on_week
FROM site_calendars
WINDOW by_date AS (PARTITION BY canonical_site_id ORDER BY transaction_date)
