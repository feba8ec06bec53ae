-- uses: site_calendars
SELECT
    judged.canonical_site_id, judged.transaction_date, judged.payments,
    median(earlier.payments)::DECIMAL(18, 1) AS usual_payments,
    if(judged.payments > usual_payments, 'HIGH', 'LOW') AS direction
FROM (SELECT *, unnest(range(1, 9))::INTEGER AS weeks FROM site_calendars) AS judged
JOIN site_calendars AS earlier
    ON earlier.canonical_site_id = judged.canonical_site_id
    AND earlier.transaction_date = judged.transaction_date - 7 * weeks
GROUP BY judged.canonical_site_id, judged.transaction_date, judged.payments
HAVING count(*) = 8 AND pow(judged.payments - usual_payments, 2) >= 9 * (usual_payments + 1)
