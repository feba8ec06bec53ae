-- uses: payments
SELECT
    transaction_id, canonical_site_id, transaction_time, gross_charge, paid_duration_minutes,
    coalesce(typical_minutes, 90) AS estimated_minutes,
    typical_minutes IS NULL AS is_default,
    transaction_time + to_minutes(estimated_minutes) AS estimated_exit
FROM payments
LEFT JOIN tariff_bands AS band ON band.site_key = payments.site_key AND band.max_minutes = paid_duration_minutes
WHERE provider = 'EASYENTRY' AND site_type = 'barrierless'
