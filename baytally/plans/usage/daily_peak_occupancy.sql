-- A peak can only begin at midnight or with an arrival, so the stays in progress are counted at each of those.
-- uses: stays
WITH days AS (
    SELECT canonical_site_id, starts::DATE AS stay_date, count(*) AS arrivals FROM stays GROUP BY ALL
), instants AS (
    SELECT DISTINCT canonical_site_id, unnest([starts, date_trunc('day', starts)]) AS instant FROM stays
), levels AS (
    SELECT instants.canonical_site_id, instant, instant::DATE AS stay_date, count(starts) AS vehicles
    FROM instants
    LEFT JOIN stays ON stays.canonical_site_id = instants.canonical_site_id AND starts <= instant AND instant < ends
    GROUP BY ALL
)
SELECT canonical_site_id, stay_date, arrivals, vehicles AS peak_vehicles, instant AS peak_at
FROM days JOIN levels USING (canonical_site_id, stay_date)
QUALIFY row_number() OVER (PARTITION BY canonical_site_id, stay_date ORDER BY vehicles DESC, instant) = 1
