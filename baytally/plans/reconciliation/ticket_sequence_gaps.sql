-- uses: payments
WITH tickets AS (
    SELECT canonical_site_id, TRY_CAST(regexp_extract(ticket_number, '-(\d{1,18})$', 1) AS BIGINT) AS number
    FROM payments
    WHERE regexp_replace(ticket_number, '-\d{1,18}$', '') = 'TKT-' || ticket_prefix AND number IS NOT NULL
)
SELECT
    canonical_site_id,
    lag(number) OVER (PARTITION BY canonical_site_id ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    number - first_missing AS missing_tickets
FROM tickets
QUALIFY missing_tickets > 0
