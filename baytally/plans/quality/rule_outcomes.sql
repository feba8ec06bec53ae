-- Whether each payment breaks each quality rule.
-- uses: payments
SELECT
    provider, transaction_id, canonical_site_id, transaction_time, amount_paid, _source_file AS source_file,
    {
        'unknown_charge': gross_charge IS NULL,
        'sentinel_method': payment_method = 'UNKNOWN',
        'mixed_case_method': payment_method <> upper(payment_method),
        'negative_duration': duration_minutes < 0,
        'unmapped_site': canonical_site_id IS NULL,
        'barrierless_measured': site_type = 'barrierless' AND duration_minutes IS NOT NULL,
        'barrier_prepaid': site_type <> 'barrierless' AND paid_duration_minutes IS NOT NULL,
        'vat_identity': round(1.2 * net_amount_paid, 1) <> round(amount_paid, 1),
        'discount_identity': abs(discount_amount + discounted_gross - gross_charge) > 0.01
    } AS breaks
FROM payments
