-- uses: legacy_silver_transform
SELECT
    CASE WHEN grouping(provider) = 0 THEN 'provider' WHEN grouping(acquirer) = 0 THEN 'acquirer' ELSE 'all' END
        AS breakdown,
    provider, acquirer,
    count(*) AS row_count,
    min(entry_timestamp)::DATE AS earliest,
    max(entry_timestamp)::DATE AS latest
FROM legacy_silver_transform
GROUP BY GROUPING SETS ((), (provider), (acquirer))
