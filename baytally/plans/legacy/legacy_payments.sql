-- The unified legacy payments, with the site key that each had in its feed.
-- uses: site_lookup
WITH parktech AS (
    SELECT * RENAME (site_id AS site_key, entry_timestamp AS came, exit_timestamp AS went, charge_amount AS charge,
                     duration_minutes AS minutes)
    FROM (SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM legacy_parktech_feed)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY
            entry_timestamp NULLS FIRST,
            [
                coalesce(value, '') FOR value IN [
                    site_id, site_name, exit_timestamp, duration_minutes, vehicle_type, payment_method, card_scheme,
                    charge_amount, discount_code, product_id, psp, acquirer, psp_reference, source_file
                ]
            ],
            received_at
    ) = 1
), vendpark AS (
    SELECT * RENAME (txn_ref AS transaction_id, car_park_slug AS site_key, arrival AS came, departure AS went,
                     stay_minutes AS minutes, vehicle AS vehicle_type, payment_type AS payment_method,
                     amount_charged AS charge)
    FROM (SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM legacy_vendpark_feed)
), easyentry AS (
    SELECT *
        REPLACE (regexp_replace(charge, '[^0-9.-]', '', 'g') AS charge)
        RENAME (id AS transaction_id, site_uuid AS site_key, entry_time AS came, exit_time AS went,
                duration_mins AS minutes, vehicle_class AS vehicle_type)
    FROM (SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM legacy_easyentry_feed)
), typed AS (
    SELECT
        * EXCLUDE (site_name, came, went, minutes, charge, payment_method),
        if(
            provider = 'VENDPARK',
            try_strptime(regexp_extract(COLUMNS(['came', 'went']), '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M'),
            try_strptime(
                regexp_extract(COLUMNS(['came', 'went']), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ'
            )
        ),
        TRY_CAST(regexp_extract(minutes, '^ *[+-]?\d{1,9} *$') AS INTEGER) AS minutes,
        TRY_CAST(regexp_extract(charge, '^ *[+-]?\d{1,9}(\.\d+)? *$') AS DECIMAL(18, 2)) AS charge,
        nullif(upper(trim(payment_method, ' ')), '') AS method
    FROM (
        SELECT *, 'PARKTECH' AS provider FROM parktech
        UNION ALL BY NAME SELECT *, 'VENDPARK' AS provider FROM vendpark
        UNION ALL BY NAME SELECT *, 'EASYENTRY' AS provider FROM easyentry
    )
)
SELECT
    transaction_id, canonical_site_id, site_name, city, capacity,
    came AS entry_timestamp,
    if(provider = 'VENDPARK' AND went < came, NULL, went) AS exit_timestamp,
    CASE
        WHEN provider = 'PARKTECH' OR minutes > 0 THEN minutes
        WHEN provider = 'EASYENTRY' AND minutes < 0 THEN -minutes
        ELSE date_diff('second', came, exit_timestamp) // 60
    END::INTEGER AS duration_minutes,
    vehicle_type,
    CASE provider
        WHEN 'PARKTECH' THEN nullif(method, 'UNKNOWN')
        WHEN 'VENDPARK' THEN regexp_replace(method, '[[:space:]]+', '_', 'g')
        ELSE method
    END AS payment_method,
    card_scheme,
    if(provider = 'PARKTECH', coalesce(charge, 0), charge) AS charge_amount,
    discount_code, product_id, psp, acquirer, psp_reference, provider,
    received_at AS _ingested_at,
    source_file AS _source_file,
    site_key
FROM typed LEFT JOIN site_lookup USING (provider, site_key)
