-- uses: payments
SELECT
    canonical_site_id, isodow(arrived)::INTEGER AS day_of_week, hour(arrived)::INTEGER AS hour_of_day,
    count(*) AS arrivals,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
    avg(stay_minutes)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_duration_minutes,
    (100 * arrivals / sum(arrivals) OVER (PARTITION BY canonical_site_id))::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS pct_of_site_arrivals
FROM (SELECT *, coalesce(entry_timestamp, transaction_time) AS arrived FROM payments)
WHERE canonical_site_id IS NOT NULL AND arrived IS NOT NULL
GROUP BY canonical_site_id, day_of_week, hour_of_day
