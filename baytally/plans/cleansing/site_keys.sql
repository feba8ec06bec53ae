-- One row for each key that a site has at a provider.
-- uses: sites
SELECT *
FROM (SELECT * RENAME (parktech_id AS PARKTECH, vendpark_slug AS VENDPARK, easyentry_uuid AS EASYENTRY) FROM sites)
UNPIVOT (site_key FOR provider IN (PARKTECH, VENDPARK, EASYENTRY))
