-- uses: payments
WITH newcomers AS (
    SELECT
        plate, min(transaction_date) AS first_date, min(month_label) AS first_month,
        count(*) OVER (PARTITION BY min(month_label)) AS cohort_size
    FROM payments
    WHERE plate IS NOT NULL
    GROUP BY plate
)
SELECT
    first_month, date_diff('month', first_date, transaction_date)::INTEGER AS months_later,
    count(DISTINCT plate) AS vehicles,
    (100 * vehicles / cohort_size)::DECIMAL(28, 9)::DECIMAL(18, 1) AS retained_pct
FROM payments JOIN newcomers USING (plate)
WHERE transaction_date IS NOT NULL
GROUP BY first_month, months_later, cohort_size
