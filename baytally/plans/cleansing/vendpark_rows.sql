-- Every row of the net-basis feed, cleansed.
WITH raw AS (
    SELECT nullif(COLUMNS(* EXCLUDE (received_at)), ''), received_at FROM vendpark_feed
), typed AS (
    SELECT
        txn_ref AS transaction_id, car_park_slug AS site_key, vrm, card_scheme, discount_code, product_id, psp,
        acquirer, psp_reference, received_at AS _ingested_at, source_file AS _source_file,
        list_value(*COLUMNS(* EXCLUDE (source_file, received_at))) AS sent,
        nullif(regexp_replace(upper(trim(payment_type, ' ')), '[[:space:]]+', '_', 'g'), '') AS payment_method,
        try_strptime(
            regexp_extract(COLUMNS(['arrival', 'departure', 'transaction_time']), '^\d\d/\d\d/\d{4} \d\d:\d\d$'),
            '%d/%m/%Y %H:%M'
        ),
        TRY_CAST(regexp_extract(stay_minutes, '^ *[+-]?\d{1,9} *$') AS INTEGER) AS stay_minutes,
        TRY_CAST(
            regexp_extract(
                COLUMNS(['net_charge', 'discounted_net', 'vat_amount', 'amount_paid']), '^ *[+-]?\d{1,9}(\.\d+)? *$'
            ) AS DECIMAL(18, 2)
        ) AS 'feed_\0'
    FROM raw
)
SELECT
    * EXCLUDE (arrival, departure, stay_minutes),
    arrival AS entry_timestamp,
    if(departure < arrival, NULL, departure) AS exit_timestamp,
    if(stay_minutes > 0, stay_minutes, date_diff('minute', arrival, exit_timestamp))::INTEGER AS duration_minutes,
    (feed_net_charge * 1.2)::DECIMAL(18, 2) AS gross_charge,
    (gross_charge * (feed_net_charge - feed_discounted_net)::DOUBLE / nullif(feed_net_charge, 0))
        ::DECIMAL(28, 9)::DECIMAL(18, 2) AS discount_amount,
    gross_charge - discount_amount AS amount_paid,
    amount_paid AS discounted_gross,
    0.2::DECIMAL(6, 4) AS vat_rate,
    (amount_paid / 6)::DECIMAL(28, 9)::DECIMAL(18, 2) AS vat_amount,
    gross_charge - (gross_charge / 6)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_charge,
    discount_amount - (discount_amount / 6)::DECIMAL(28, 9)::DECIMAL(18, 2) AS net_discount_amount,
    amount_paid - vat_amount AS net_amount_paid,
    'VENDPARK' AS provider
FROM typed
