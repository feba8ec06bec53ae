-- uses: camera_stays
WITH marked AS (
    SELECT *, date_diff('second', lag(exit_timestamp) OVER in_order, entry_timestamp) BETWEEN 0 AND 1800 AS continues
    FROM camera_stays
    WINDOW in_order AS (PARTITION BY plate, canonical_site_id ORDER BY entry_timestamp, exit_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER in_order AS chain_number
    FROM marked
    WINDOW in_order AS (PARTITION BY plate, canonical_site_id ORDER BY entry_timestamp, exit_timestamp)
)
SELECT
    plate, canonical_site_id,
    min(entry_timestamp) AS chain_start,
    max(exit_timestamp) AS chain_end,
    count(*) AS stays,
    count(*) FILTER (claims_free_hours) AS free_hour_claims,
    sum(discount)::DECIMAL(18, 2) AS total_discount
FROM numbered
GROUP BY plate, canonical_site_id, chain_number
HAVING count(*) > 1
