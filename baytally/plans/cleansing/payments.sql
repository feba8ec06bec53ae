-- The unified payments, with the working columns that other statements need.
-- uses: conformed_rows
SELECT
    * EXCLUDE (sent, place),
    strftime(transaction_time, '%Y-%m') AS month_label,
    coalesce(duration_minutes, paid_duration_minutes) AS stay_minutes,
    nullif(upper(replace(vrm, ' ', '')), '') AS plate
FROM conformed_rows
WHERE coalesce(place, 1) = 1
