-- uses: payments
WITH cash AS (
    SELECT
        canonical_site_id, provider, amount_paid,
        (
            SELECT min(bag.collected_at) FROM cash_collections AS bag
            WHERE bag.canonical_site_id = payments.canonical_site_id AND bag.collected_at >= transaction_time
        ) AS collected_at
    FROM payments
    WHERE payment_method = 'CASH' AND canonical_site_id IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT
    canonical_site_id, collected_at,
    count(bag_id) AS bags,
    count(provider) AS cash_payments,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS expected_amount,
    if(count(counted) = bags, sum(counted), NULL)::DECIMAL(18, 2) AS counted_amount,
    counted_amount - expected_amount AS difference,
    CASE
        WHEN bags = 0 THEN 'UNCOLLECTED'
        WHEN counted_amount IS NULL THEN 'UNCOUNTED'
        WHEN difference < 0 THEN 'SHORT'
        WHEN difference = 0 THEN 'BALANCED'
        ELSE 'OVER'
    END AS status
FROM (FROM cash UNION ALL BY NAME SELECT * RENAME (counted_amount AS counted) FROM cash_collections)
GROUP BY canonical_site_id, collected_at
