-- uses: gross_priced_payments
SELECT
    provider, transaction_id, discount_code, expected_gross, expected_discount, expected_paid, expected_vat,
    amount_paid, difference
FROM gross_priced_payments
