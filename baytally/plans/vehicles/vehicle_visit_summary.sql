-- uses: payments
WITH usual AS (
    SELECT plate, canonical_site_id AS usual_site_id
    FROM payments
    WHERE canonical_site_id IS NOT NULL
    GROUP BY plate, canonical_site_id
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY count(*) DESC, canonical_site_id) = 1
)
SELECT
    plate,
    count(*) AS visits,
    count(DISTINCT canonical_site_id) AS sites_visited,
    min(transaction_time) AS first_seen,
    max(transaction_time) AS last_seen,
    sum(amount_paid)::DECIMAL(18, 2) AS total_amount_paid,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    usual_site_id
FROM payments LEFT JOIN usual USING (plate)
WHERE plate IS NOT NULL
GROUP BY plate, usual_site_id
