-- uses: gross_priced_payments, net_priced_payments
WITH compared AS (
    SELECT
        *,
        if(duration_minutes < 0, NULL, expected_paid) AS due,
        gross_charge - (
            SELECT first(price ORDER BY abs(price - priced.gross_charge), price)
            FROM tariff_bands WHERE tariff_bands.site_key = priced.site_key
        ) AS over_nearest
    FROM (FROM gross_priced_payments UNION ALL BY NAME FROM net_priced_payments) AS priced
), classed AS (
    SELECT
        *,
        CASE
            WHEN amount_paid < 0 OR gross_charge < 0 THEN 'refund'
            WHEN gross_charge IS NULL OR if(due IS NULL, amount_paid, difference) IS NULL THEN 'unknown'
            WHEN due IS NULL AND site_type = 'barrierless' AND over_nearest != 0 THEN 'off_tariff'
            WHEN due IS NULL THEN 'unpriceable'
            WHEN difference < -0.01 THEN 'undercharged'
            WHEN difference > 0.01 THEN 'overcharged'
            ELSE 'correct'
        END AS kind
    FROM compared
)
SELECT
    month_label, canonical_site_id,
    count(*) AS payments,
    coalesce(sum(due) FILTER (kind != 'refund'), 0)::DECIMAL(18, 2) AS expected_paid,
    count(*) FILTER (kind = 'refund') AS refund_payments,
    count(*) FILTER (kind = 'unknown') AS unknown_payments,
    count(*) FILTER (kind = 'off_tariff') AS off_tariff_payments,
    count(*) FILTER (kind = 'unpriceable') AS unpriceable_payments,
    count(*) FILTER (kind = 'undercharged') AS undercharged_payments,
    count(*) FILTER (kind = 'overcharged') AS overcharged_payments,
    count(*) FILTER (kind = 'correct') AS correct_payments,
    coalesce(sum(abs(amount_paid)) FILTER (kind = 'refund'), 0)::DECIMAL(18, 2) AS refund_amount,
    coalesce(sum(due) FILTER (kind = 'unknown'), 0)::DECIMAL(18, 2) AS unknown_amount,
    coalesce(sum(greatest(-over_nearest, 0)) FILTER (kind = 'off_tariff'), 0)::DECIMAL(18, 2) AS off_tariff_shortfall,
    coalesce(sum(greatest(over_nearest, 0)) FILTER (kind = 'off_tariff'), 0)::DECIMAL(18, 2) AS off_tariff_excess,
    coalesce(sum(amount_paid) FILTER (kind = 'unpriceable'), 0)::DECIMAL(18, 2) AS unpriceable_amount,
    coalesce(sum(-difference) FILTER (kind = 'undercharged'), 0)::DECIMAL(18, 2) AS undercharged_amount,
    coalesce(sum(difference) FILTER (kind = 'overcharged'), 0)::DECIMAL(18, 2) AS overcharged_amount
FROM classed
GROUP BY month_label, canonical_site_id
