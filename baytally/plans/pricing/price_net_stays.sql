-- uses: net_priced_payments
SELECT
    transaction_id, discount_code, expected_net, expected_discount_net, expected_discounted_net, expected_vat,
    expected_paid, feed_amount_paid AS feed_paid, difference
FROM net_priced_payments
