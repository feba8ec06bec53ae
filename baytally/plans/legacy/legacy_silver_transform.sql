-- uses: legacy_payments
SELECT * EXCLUDE (site_key) FROM legacy_payments
