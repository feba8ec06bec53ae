-- uses: legacy_payments, tariffs
WITH priced AS (
    SELECT
        provider, transaction_id, vehicle_type, discount_code, charge_amount, discount_type, discount_value,
        free_hours_price,
        vehicle_type IS NOT DISTINCT FROM 'DISABLED_BADGE' AS has_badge,
        if(
            duration_minutes IS NULL, NULL,
            coalesce([band FOR band IN bands IF band.max_minutes >= duration_minutes][1], bands[-1]).price
        ) AS price
    FROM legacy_payments LEFT JOIN tariffs USING (site_key) LEFT JOIN discount_schemes USING (discount_code)
)
SELECT
    provider, transaction_id, vehicle_type, discount_code, charge_amount,
    if(has_badge, 'BLUE-BADGE', discount_code) AS expected_code,
    CASE
        WHEN has_badge THEN 0
        WHEN price IS NULL THEN NULL
        WHEN discount_type = 'free' THEN 0
        WHEN discount_type = 'percentage' THEN price * (1 - coalesce(discount_value, 0))
        WHEN discount_type = '2hr_free' THEN greatest(price - free_hours_price, 0)
        ELSE price
    END::DECIMAL(18, 2) AS expected_charge,
    charge_amount - expected_charge AS difference,
    (has_badge AND charge_amount > 0) IS TRUE AS concession_missed
FROM priced
