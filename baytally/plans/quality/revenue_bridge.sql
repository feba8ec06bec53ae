-- The amount paid is column 18 of the gross-basis feed.
-- uses: conformed_rows
SELECT
    provider, _source_file AS source_file,
    coalesce(sum(stated), 0)::DECIMAL(18, 2) AS stated_paid,
    coalesce(sum(stated) FILTER (NOT is_kept), 0)::DECIMAL(18, 2) AS dropped,
    coalesce(sum(stated) FILTER (is_kept AND amount_paid IS NULL), 0)::DECIMAL(18, 2) AS distrusted,
    coalesce(sum(amount_paid - coalesce(stated, 0)) FILTER (is_kept), 0)::DECIMAL(18, 2) AS converted,
    stated_paid - dropped - distrusted + converted AS reported_paid
FROM (
    SELECT
        *,
        coalesce(place, 1) = 1 AS is_kept,
        CASE provider
            WHEN 'PARKTECH' THEN TRY_CAST(regexp_extract(sent[18], '^ *[+-]?\d{1,9}(\.\d+)? *$') AS DECIMAL(18, 2))
            WHEN 'VENDPARK' THEN feed_amount_paid
            ELSE amount_paid
        END AS stated
    FROM conformed_rows
)
GROUP BY provider, source_file
