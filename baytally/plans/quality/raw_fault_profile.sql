-- uses: easyentry_rows
WITH findings AS (
    SELECT 'PARKTECH' AS provider, source_file, unnest(map_entries(MAP {
        'missing_charge': NOT regexp_full_match(coalesce(gross_charge, ''), ' *[+-]?\d{1,9}(\.\d+)? *'),
        'unknown_method': upper(trim(payment_method, ' ')) = 'UNKNOWN',
        'repeated_id': transaction_id <> '' AND uses > 1
    })) AS finding
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS uses FROM parktech_feed)
    UNION ALL
    SELECT 'VENDPARK', source_file, unnest(map_entries(MAP {
        'mixed_case_method': payment_type <> upper(payment_type),
        'exit_before_entry':
            try_strptime(regexp_extract(departure, '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M')
            < try_strptime(regexp_extract(arrival, '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M'),
        'missing_duration': NOT regexp_full_match(coalesce(stay_minutes, ''), ' *[+-]?\d{1,9} *')
    }))
    FROM vendpark_feed
    UNION ALL
    SELECT 'EASYENTRY', _source_file, {
        'key': 'missing_exit',
        'value': entry_timestamp IS NOT NULL AND exit_timestamp IS NULL
    }
    FROM easyentry_rows
    UNION ALL
    SELECT 'EASYENTRY', source_file, {
        'key': 'negative_duration',
        'value': TRY_CAST(regexp_extract(duration_mins, '^ *[+-]?\d{1,9} *$') AS INTEGER) < 0
    }
    FROM easyentry_feed
)
SELECT
    provider, source_file, finding.key AS fault,
    count(*) FILTER (finding.value) AS fault_rows,
    count(*) AS file_rows,
    (100 * fault_rows / file_rows)::DECIMAL(28, 9)::DECIMAL(18, 2) AS fault_pct
FROM findings
GROUP BY provider, source_file, fault
