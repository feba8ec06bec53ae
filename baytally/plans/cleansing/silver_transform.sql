-- uses: payments
SELECT
    transaction_id, canonical_site_id, site_name, city, capacity, site_type, payment_type, vrm, ticket_number,
    entry_timestamp, exit_timestamp, transaction_time, duration_minutes, paid_duration_minutes, payment_method,
    card_scheme, gross_charge, discount_code, product_id, discount_amount, discounted_gross, vat_rate, vat_amount,
    net_charge, net_discount_amount, net_amount_paid, amount_paid, psp, acquirer, psp_reference, provider,
    _ingested_at, _source_file
FROM payments
