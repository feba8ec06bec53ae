-- Every row of the gross-basis feed, cleansed, and its place among the rows with its id.
-- DuckDB divides in doubles; a quotient goes through nine decimal places so that exact halves stay exact.
WITH raw AS (
    SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM parktech_feed
), typed AS (
    SELECT
        transaction_id, site_id AS site_key, vrm, card_scheme, discount_code, product_id, psp, acquirer,
        psp_reference, received_at AS _ingested_at, source_file AS _source_file,
        list_value(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
        nullif(nullif(upper(trim(payment_method, ' ')), ''), 'UNKNOWN') AS payment_method,
        try_strptime(
            regexp_extract(
                COLUMNS(['entry_timestamp', 'exit_timestamp', 'transaction_time']),
                '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'
            ),
            '%Y-%m-%dT%H:%M:%SZ'
        ),
        TRY_CAST(regexp_extract(duration_minutes, '^ *[+-]?\d{1,9} *$') AS INTEGER) AS duration_minutes,
        TRY_CAST(regexp_extract(vat_rate, '^ *[+-]?\d{1,9}(\.\d+)? *$') AS DECIMAL(6, 4)) AS rate,
        TRY_CAST(
            regexp_extract(
                COLUMNS(['gross_charge', 'discount_amount', 'discounted_charge', 'vat_amount', 'amount_paid']),
                '^ *[+-]?\d{1,9}(\.\d+)? *$'
            ) AS DECIMAL(18, 2)
        ),
        row_number() OVER (
            PARTITION BY raw.transaction_id
            ORDER BY
                raw.entry_timestamp NULLS FIRST,
                [coalesce(value, '') FOR value IN list_value(*COLUMNS(* EXCLUDE (received_at)))],
                received_at
        ) AS place
    FROM raw
), trusted AS (
    SELECT
        * EXCLUDE (discount_amount, discounted_charge, vat_amount, amount_paid, rate),
        if(gross_charge IS NULL, NULL, discount_amount) AS discount_amount,
        if(gross_charge IS NULL, NULL, discounted_charge) AS discounted_gross,
        if(gross_charge IS NULL, NULL, vat_amount) AS vat_amount,
        if(gross_charge IS NULL, NULL, amount_paid) AS amount_paid,
        if(gross_charge IS NULL, NULL, rate) AS vat_rate
    FROM typed
)
SELECT
    *,
    (gross_charge / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_charge,
    (discount_amount / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_discount_amount,
    (amount_paid / 1.2)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_amount_paid,
    'PARKTECH' AS provider
FROM trusted
