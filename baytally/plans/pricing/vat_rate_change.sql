-- uses: payments
WITH at_rates AS (
    SELECT *, unnest([0.2, 0.175])::DECIMAL(6, 4) AS r FROM payments
), restated AS (
    SELECT
        r, provider, gross_charge AS gross, discount_amount AS discount, amount_paid AS paid, vat_amount AS vat,
        (gross / (1 + r))::DECIMAL(28, 9)::DECIMAL(18, 2) AS net,
        (if(provider = 'PARKTECH', paid, discounted_gross) / (1 + r))::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_paid
    FROM at_rates
    WHERE provider <> 'VENDPARK'
    UNION ALL
    SELECT
        r, provider,
        (feed_net_charge * (1 + r))::DECIMAL(18, 2) AS gross,
        (gross * (feed_net_charge - feed_discounted_net)::DOUBLE / nullif(feed_net_charge, 0))
            ::DECIMAL(28, 9)::DECIMAL(18, 2) AS discount,
        gross - discount AS paid,
        (paid * r / (1 + r))::DECIMAL(28, 9)::DECIMAL(18, 2) AS vat,
        gross - (gross * r / (1 + r))::DECIMAL(28, 9)::DECIMAL(18, 2) AS net,
        paid - vat AS net_paid
    FROM at_rates
    WHERE provider = 'VENDPARK'
)
SELECT
    r AS applied_rate, provider,
    sum(gross)::DECIMAL(18, 2) AS total_gross,
    sum(net)::DECIMAL(18, 2) AS total_net_charge,
    sum(discount)::DECIMAL(18, 2) AS total_discounts,
    sum(vat)::DECIMAL(18, 2) AS total_vat,
    sum(net_paid)::DECIMAL(18, 2) AS total_net_paid,
    sum(paid)::DECIMAL(18, 2) AS total_paid
FROM restated
GROUP BY r, provider
