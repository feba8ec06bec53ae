-- The gross-basis providers' payments with what they should cost.
-- uses: rated_payments
SELECT
    *,
    tariff_band.price AS expected_gross,
    CASE
        WHEN expected_gross IS NULL THEN NULL
        WHEN discount_type = 'free' THEN expected_gross
        WHEN discount_type = 'percentage' THEN expected_gross * discount_value
        WHEN discount_type = '2hr_free' THEN least(expected_gross, free_hours_price)
        ELSE 0
    END::DECIMAL(18, 2) AS expected_discount,
    if(expected_gross IS NULL, NULL, greatest(expected_gross - expected_discount, 0)) AS expected_paid,
    (expected_paid / 6)::DECIMAL(28, 9)::DECIMAL(18, 2) AS expected_vat,
    amount_paid - expected_paid AS difference
FROM rated_payments
WHERE provider IN ('PARKTECH', 'EASYENTRY')
