WITH cells AS (
    SELECT 'PARKTECH' AS provider, received_at, column_name, text
    FROM parktech_feed UNPIVOT (text FOR column_name IN (
        entry_timestamp, exit_timestamp, transaction_time, duration_minutes, gross_charge, discount_amount,
        discounted_charge, vat_rate, vat_amount, amount_paid
    ))
    UNION ALL
    SELECT 'VENDPARK', received_at, column_name, text
    FROM vendpark_feed UNPIVOT (text FOR column_name IN (
        arrival, departure, transaction_time, stay_minutes, net_charge, discounted_net, vat_rate, vat_amount,
        amount_paid
    ))
    UNION ALL
    SELECT 'EASYENTRY', received_at, column_name, text
    FROM easyentry_feed UNPIVOT (text FOR column_name IN (
        entry_time, exit_time, transaction_time, duration_mins, full_price, discounted_price, vat_pct, tax_amount,
        charged
    ))
)
SELECT
    provider, column_name, regexp_replace(text, '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count, min(text) AS example, min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT *, regexp_extract(text, '^ *[+-]?\d{1,9}(\.\d+)? *$') AS number FROM cells)
WHERE text <> '' AND CASE
    WHEN provider = 'VENDPARK' AND column_name IN ('arrival', 'departure', 'transaction_time')
        THEN try_strptime(regexp_extract(text, '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M') IS NULL
    WHEN column_name LIKE '%_time%'
        THEN try_strptime(regexp_extract(text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ') IS NULL
    WHEN column_name LIKE '%_min%' THEN NOT regexp_full_match(text, ' *[+-]?\d{1,9} *')
    WHEN column_name = 'vat_rate' THEN TRY_CAST(number AS DECIMAL(6, 4)) IS NULL
    WHEN column_name = 'vat_pct' THEN TRY_CAST(number AS DECIMAL(6, 2)) IS NULL
    WHEN provider = 'EASYENTRY'
        THEN NOT regexp_full_match(regexp_replace(text, '[^0-9.-]', '', 'g'), '-?\d{1,9}(\.\d+)?')
    ELSE number = ''
END
GROUP BY provider, column_name, shape
