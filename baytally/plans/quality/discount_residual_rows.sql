-- uses: payments
SELECT
    provider, transaction_id, canonical_site_id, discount_code, gross_charge, discount_amount, discounted_gross,
    discount_amount + discounted_gross - gross_charge AS diff,
    diff > 1 AS over_one_pound
FROM payments
WHERE abs(diff) > 0.01
