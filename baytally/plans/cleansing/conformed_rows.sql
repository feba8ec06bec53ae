-- Every row of the three feeds, before deduplication, with its site and prepaid minutes.
-- uses: parktech_rows, vendpark_rows, easyentry_rows, site_lookup
SELECT
    *,
    transaction_time::DATE AS transaction_date,
    CASE WHEN provider = 'EASYENTRY' AND site_type = 'barrierless' THEN (
        SELECT max(max_minutes) FROM tariff_bands AS band
        WHERE band.site_key = feeds.site_key AND band.price = feeds.gross_charge
    ) END AS paid_duration_minutes
FROM (FROM parktech_rows UNION ALL BY NAME FROM vendpark_rows UNION ALL BY NAME FROM easyentry_rows) AS feeds
LEFT JOIN site_lookup USING (provider, site_key)
