-- When each vehicle was in its site: measured, or at barrierless sites as prepaid.
-- uses: payments
SELECT
    canonical_site_id, capacity,
    if(site_type = 'barrierless', transaction_time, entry_timestamp) AS starts,
    if(site_type = 'barrierless', transaction_time + to_minutes(paid_duration_minutes), exit_timestamp) AS ends
FROM payments
WHERE canonical_site_id IS NOT NULL AND starts < ends
