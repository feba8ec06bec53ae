-- The net-basis provider's payments with what they should cost.
-- uses: rated_payments
SELECT
    *,
    (tariff_band.price / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS expected_net,
    CASE
        WHEN expected_net IS NULL THEN NULL
        WHEN discount_type = 'free' THEN expected_net
        WHEN discount_type = 'percentage' THEN expected_net * discount_value
        WHEN discount_type = '2hr_free' THEN least(expected_net, (free_hours_price / 1.2)::DECIMAL(28, 9))
        ELSE 0
    END::DECIMAL(18, 2) AS expected_discount_net,
    if(expected_net IS NULL, NULL, greatest(expected_net - expected_discount_net, 0)) AS expected_discounted_net,
    (expected_discounted_net * 0.2)::DECIMAL(18, 2) AS expected_vat,
    expected_discounted_net + expected_vat AS expected_paid,
    feed_amount_paid - expected_paid AS difference
FROM rated_payments
WHERE provider = 'VENDPARK'
