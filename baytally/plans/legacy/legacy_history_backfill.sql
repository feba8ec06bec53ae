-- uses: legacy_silver_transform, payments
SELECT
    month_label, canonical_site_id,
    count(legacy_id) AS legacy_transactions,
    count(transaction_id) AS current_transactions,
    sum(amount_paid)::DECIMAL(18, 2) AS revenue,
    count(*) FILTER (amount_paid IS NULL) AS unknown_amounts
FROM (
    SELECT month_label, canonical_site_id, transaction_id, amount_paid FROM payments
    UNION ALL BY NAME
    SELECT
        strftime(entry_timestamp, '%Y-%m') AS month_label, canonical_site_id, transaction_id AS legacy_id,
        charge_amount AS amount_paid
    FROM legacy_silver_transform
)
GROUP BY month_label, canonical_site_id
