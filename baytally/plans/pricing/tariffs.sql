-- Each site key's bands from the shortest to the longest, and the price of a two-hour stay.
SELECT *, coalesce([band FOR band IN bands IF band.max_minutes >= 120][1], bands[-1]).price AS free_hours_price
FROM (
    SELECT site_key, list({'max_minutes': max_minutes, 'price': price::DECIMAL(18, 2)} ORDER BY max_minutes) AS bands
    FROM tariff_bands
    GROUP BY site_key
)
