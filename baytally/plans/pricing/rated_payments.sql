-- Payments with their scheme and with the band of their measured or prepaid minutes.
-- uses: payments, tariffs
SELECT
    payments.*, free_hours_price, discount_type, coalesce(discount_value, 0) AS discount_value,
    if(
        stay_minutes IS NULL, NULL, coalesce([band FOR band IN bands IF band.max_minutes >= stay_minutes][1], bands[-1])
    ) AS tariff_band
FROM payments LEFT JOIN tariffs USING (site_key) LEFT JOIN discount_schemes USING (discount_code)
