-- uses: stays
SELECT
    canonical_site_id, hour_start, count(*) AS vehicles, capacity,
    (100 * vehicles / nullif(capacity, 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS occupancy_pct
FROM (SELECT *, unnest(range(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS hour_start FROM stays)
WHERE hour_start >= starts
GROUP BY canonical_site_id, hour_start, capacity
