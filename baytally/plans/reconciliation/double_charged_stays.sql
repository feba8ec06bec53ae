-- uses: payments
WITH charges AS (
    SELECT
        canonical_site_id, coalesce(plate, if(ticket_number LIKE 'TKT-%', ticket_number, NULL)) AS stay_token,
        entry_timestamp, max(amount_paid) AS paid
    FROM payments
    WHERE transaction_id IS NOT NULL AND canonical_site_id IS NOT NULL AND entry_timestamp IS NOT NULL
        AND stay_token IS NOT NULL AND amount_paid > 0
    GROUP BY canonical_site_id, stay_token, entry_timestamp, provider, transaction_id
)
SELECT
    canonical_site_id, stay_token, entry_timestamp,
    count(*) AS payments, sum(paid)::DECIMAL(18, 2) AS total_paid, total_paid - max(paid) AS excess_paid
FROM charges
GROUP BY canonical_site_id, stay_token, entry_timestamp
HAVING count(*) > 1
