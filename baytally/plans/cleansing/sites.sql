-- The site map, typed.
SELECT
    * EXCLUDE (capacity, open_hour, close_hour),
    TRY_CAST(regexp_extract(COLUMNS(['capacity', 'open_hour', 'close_hour']), '^ *[+-]?[0-9]{1,9} *$') AS INTEGER)
FROM (SELECT nullif(COLUMNS(*), '') FROM site_map)
