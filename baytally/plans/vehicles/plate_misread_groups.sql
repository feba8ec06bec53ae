-- uses: payments
WITH RECURSIVE seen AS (
    SELECT canonical_site_id, plate FROM payments WHERE canonical_site_id IS NOT NULL AND plate IS NOT NULL
), halves AS (
    SELECT canonical_site_id, plate, left(plate, i - 1) AS head, substr(plate, i + 1) AS tail
    FROM (SELECT DISTINCT *, unnest(generate_series(1, length(plate))) AS i FROM seen)
), links AS (
    SELECT DISTINCT one.plate, another.plate AS other
    FROM halves AS one JOIN halves AS another USING (canonical_site_id, head, tail)
    WHERE one.plate <> another.plate
), reachable(plate, other) AS (
    FROM links
    UNION
    SELECT reachable.plate, links.other FROM reachable JOIN links ON links.plate = reachable.other
), counted AS (
    SELECT plate, count(*) AS n FROM seen GROUP BY plate
)
SELECT
    reachable.plate,
    max(n) FILTER (other = reachable.plate) AS plate_reads,
    first(other ORDER BY n DESC, other) AS group_plate,
    count(*) AS group_size,
    sum(n)::BIGINT AS group_reads
FROM reachable JOIN counted ON counted.plate = reachable.other
GROUP BY reachable.plate
