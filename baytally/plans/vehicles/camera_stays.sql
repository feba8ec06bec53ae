-- Each stay that the cameras saw from entry to exit, once.
-- uses: payments
SELECT
    plate, canonical_site_id, entry_timestamp, exit_timestamp,
    coalesce(max(discount_amount), 0) AS discount,
    bool_or(discount_type IS NOT DISTINCT FROM '2hr_free') AS claims_free_hours
FROM payments LEFT JOIN discount_schemes USING (discount_code)
WHERE plate IS NOT NULL AND canonical_site_id IS NOT NULL AND entry_timestamp < exit_timestamp
GROUP BY plate, canonical_site_id, entry_timestamp, exit_timestamp
