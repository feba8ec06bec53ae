-- uses: payments
WITH timed AS (
    SELECT *, date_diff('second', transaction_time, exit_timestamp) AS seconds_before_exit FROM payments
)
SELECT rule, provider, transaction_id, canonical_site_id, transaction_time, exit_timestamp, seconds_before_exit
FROM (
    SELECT 'exit_window' AS rule, * FROM timed
    WHERE payment_type = 'pay_on_exit' AND seconds_before_exit NOT BETWEEN 60 AND 300
    UNION ALL
    SELECT 'outside_hours', * FROM timed
    WHERE site_type = 'barrierless' AND open_hour IS NOT NULL AND close_hour IS NOT NULL
        AND hour(transaction_time) NOT BETWEEN open_hour AND close_hour - 1
)
