-- uses: vendpark_rows
SELECT
    feed_net_charge AS feed_net, feed_discounted_net, feed_vat_amount AS feed_vat, feed_amount_paid AS feed_paid,
    gross_charge, vat_amount, amount_paid,
    count(*) AS row_count,
    sum(vat_amount - feed_vat_amount)::DECIMAL(18, 2) AS vat_drift,
    sum(amount_paid - feed_amount_paid)::DECIMAL(18, 2) AS paid_drift
FROM vendpark_rows
GROUP BY ALL
