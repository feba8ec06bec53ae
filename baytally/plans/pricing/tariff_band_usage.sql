-- uses: rated_payments
SELECT
    band.site_key, band.max_minutes, band.price::DECIMAL(18, 2) AS price,
    count(provider) AS stays,
    count(*) FILTER (stay_minutes > band.max_minutes) AS capped_stays,
    coalesce(sum(gross_charge), 0)::DECIMAL(18, 2) AS total_gross_charge,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS total_amount_paid,
    (100 * stays / nullif(sum(stays) OVER (PARTITION BY band.site_key), 0))::DECIMAL(28, 9)::DECIMAL(18, 1)
        AS pct_of_site_stays
FROM tariff_bands AS band
LEFT JOIN rated_payments AS stay ON stay.site_key = band.site_key AND stay.tariff_band.max_minutes = band.max_minutes
GROUP BY band.site_key, band.max_minutes, band.price
