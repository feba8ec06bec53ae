-- uses: rated_payments
SELECT
    canonical_site_id,
    count(*) AS priced_stays,
    count(*) FILTER (with_grace < tariff_band.price) AS cheaper_stays,
    sum(tariff_band.price)::DECIMAL(18, 2) AS tariff_value,
    (tariff_value - sum(with_grace))::DECIMAL(18, 2) AS cost,
    (100 * cost / nullif(tariff_value, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS cost_pct
FROM (
    SELECT
        *,
        coalesce([band FOR band IN bands IF band.max_minutes + 10 >= duration_minutes][1], bands[-1]).price
            AS with_grace
    FROM rated_payments JOIN tariffs USING (site_key)
    WHERE duration_minutes IS NOT NULL
)
GROUP BY canonical_site_id
