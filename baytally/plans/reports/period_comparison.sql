-- uses: payments
WITH months AS (
    SELECT
        month_label, canonical_site_id, site_name,
        sum(gross_charge)::DECIMAL(18, 2) AS gross, sum(net_amount_paid)::DECIMAL(18, 2) AS net
    FROM payments
    GROUP BY month_label, canonical_site_id, site_name
)
SELECT
    canonical_site_id, earlier.site_name, earlier.gross AS gross_2025, later.gross AS gross_2026,
    later.gross - earlier.gross AS gross_delta, earlier.net AS net_2025, later.net AS net_2026
FROM months AS earlier JOIN months AS later USING (canonical_site_id)
WHERE earlier.month_label = '2025-03' AND later.month_label = '2026-03'
