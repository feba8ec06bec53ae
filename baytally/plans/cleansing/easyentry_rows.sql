-- Every row of the currency-text feed, cleansed.
WITH raw AS (
    SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM easyentry_feed
), typed AS (
    SELECT
        id AS transaction_id, site_uuid AS site_key, ticket_number, card_scheme, discount_code, product_id, psp,
        acquirer, psp_reference, received_at AS _ingested_at, source_file AS _source_file,
        list_value(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
        nullif(upper(trim(payment_method, ' ')), '') AS payment_method,
        try_strptime(
            regexp_extract(
                COLUMNS(['entry_time', 'exit_time', 'transaction_time']), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'
            ),
            '%Y-%m-%dT%H:%M:%SZ'
        ),
        TRY_CAST(regexp_extract(duration_mins, '^ *[+-]?\d{1,9} *$') AS INTEGER) AS duration_mins,
        TRY_CAST(regexp_extract(vat_pct, '^ *[+-]?\d{1,9}(\.\d+)? *$') AS DECIMAL(28, 12)) AS vat_pct,
        TRY_CAST(
            regexp_extract(
                regexp_replace(
                    COLUMNS(['full_price', 'discounted_price', 'tax_amount', 'charged']), '[^0-9.-]', '', 'g'
                ),
                '^-?\d{1,9}(\.\d+)?$'
            ) AS DECIMAL(18, 2)
        )
    FROM raw
)
SELECT
    * EXCLUDE (entry_time, exit_time, duration_mins, vat_pct, full_price, discounted_price, tax_amount, charged),
    entry_time AS entry_timestamp,
    exit_time AS exit_timestamp,
    coalesce(nullif(abs(duration_mins), 0), date_diff('second', entry_time, exit_time) // 60)::INTEGER
        AS duration_minutes,
    full_price AS gross_charge,
    full_price - discounted_price AS discount_amount,
    discounted_price AS discounted_gross,
    TRY_CAST(vat_pct * 0.01 AS DECIMAL(6, 4)) AS vat_rate,
    tax_amount AS vat_amount,
    (full_price / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_charge,
    (discount_amount / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_discount_amount,
    (discounted_price / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_amount_paid,
    charged AS amount_paid,
    'EASYENTRY' AS provider
FROM typed
