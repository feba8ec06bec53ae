-- uses: payments
WITH units AS (
    SELECT
        ['site', 'city', NULL, 'estate'][grouping(city, canonical_site_id) + 1] AS grain,
        city, canonical_site_id, date_trunc('month', transaction_time) AS month_start,
        count(transaction_id) AS transactions, sum(gross_charge)::DECIMAL(18, 2) AS gross
    FROM payments
    WHERE transaction_time IS NOT NULL
    GROUP BY month_start, ROLLUP (city, canonical_site_id)
)
SELECT
    unit.grain, unit.city, unit.canonical_site_id, strftime(unit.month_start, '%Y-%m') AS month_label,
    unit.transactions, unit.gross, earlier.gross AS previous_gross, unit.gross - earlier.gross AS gross_delta,
    (100 * gross_delta / nullif(previous_gross, 0))::DECIMAL(28, 9)::DECIMAL(18, 1) AS gross_change_pct
FROM units AS unit
LEFT JOIN units AS earlier
    ON earlier.grain = unit.grain
    AND earlier.city IS NOT DISTINCT FROM unit.city
    AND earlier.canonical_site_id IS NOT DISTINCT FROM unit.canonical_site_id
    AND earlier.month_start = unit.month_start - INTERVAL 1 MONTH
