-- The one site that each provider's key stands for.
-- uses: site_keys
SELECT * FROM site_keys
QUALIFY row_number() OVER (PARTITION BY provider, site_key ORDER BY canonical_site_id) = 1
