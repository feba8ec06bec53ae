-- uses: rated_payments
SELECT
    provider, transaction_id, site_key, duration_minutes, tariff_band.max_minutes AS band_max_minutes,
    tariff_band.price AS tariff_price, gross_charge, gross_charge - tariff_price AS difference
FROM rated_payments
WHERE duration_minutes IS NOT NULL
