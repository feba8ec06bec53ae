-- uses: payments
SELECT
    min(diff) AS min_diff,
    max(diff) AS max_diff,
    avg(diff)::DECIMAL(28, 14)::DECIMAL(18, 6) AS avg_diff,
    count(diff) AS total_rows,
    count(*) FILTER (abs(diff) > 0.01) AS over_1p,
    count(*) FILTER (abs(diff) > 0.001) AS over_0p1,
    count(*) FILTER (diff <> 0) AS any_diff
FROM (SELECT discount_amount + discounted_gross - gross_charge AS diff FROM payments)
