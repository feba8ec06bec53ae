-- uses: sites, site_keys
SELECT canonical_site_id, 'no_provider_key' AS problem, NULL::VARCHAR AS provider, NULL::VARCHAR AS site_key
FROM sites WHERE coalesce(parktech_id, vendpark_slug, easyentry_uuid) IS NULL
UNION ALL
SELECT canonical_site_id, 'bad_capacity', NULL, NULL FROM sites WHERE (capacity > 0) IS NOT TRUE
UNION ALL
SELECT canonical_site_id, 'bad_site_type', NULL, NULL
FROM sites WHERE (site_type IN ('barrier_anpr', 'barrier_ticket', 'barrierless')) IS NOT TRUE
UNION ALL
SELECT canonical_site_id, 'bad_hours', NULL, NULL
FROM sites
WHERE site_type = 'barrierless' AND (0 <= open_hour AND open_hour < close_hour AND close_hour <= 24) IS NOT TRUE
UNION ALL
SELECT canonical_site_id, 'repeated_key', provider, site_key
FROM site_keys QUALIFY count(*) OVER (PARTITION BY provider, site_key) > 1
UNION ALL
SELECT canonical_site_id, 'no_tariff', provider, site_key FROM site_keys ANTI JOIN tariff_bands USING (site_key)
