-- uses: legacy_silver_transform
SELECT rule, violations, rule = 'unknown_charge' OR violations = 0 AS passed
FROM (
    SELECT
        count(*) FILTER (charge_amount IS NULL) AS unknown_charge,
        count(*) FILTER (payment_method = 'UNKNOWN') AS sentinel_method,
        count(*) FILTER (payment_method <> upper(payment_method)) AS mixed_case_method,
        count(*) FILTER (duration_minutes < 0) AS negative_duration,
        count(*) FILTER (canonical_site_id IS NULL) AS unmapped_site
    FROM legacy_silver_transform
) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
