-- uses: payments
SELECT
    discount_code, payments.product_id, scheme.product_id AS scheme_product_id,
    CASE
        WHEN provider IS NULL THEN 'UNUSED'
        WHEN discount_code IS NULL THEN 'NO_CODE'
        WHEN discount_type IS NULL THEN 'UNKNOWN_CODE'
        WHEN payments.product_id = scheme.product_id THEN 'VALID'
        ELSE 'WRONG_PRODUCT'
    END AS status,
    count(provider) AS payments,
    coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS total_discount
FROM payments FULL JOIN discount_schemes AS scheme USING (discount_code)
WHERE discount_code IS NOT NULL OR discount_amount <> 0
GROUP BY ALL
