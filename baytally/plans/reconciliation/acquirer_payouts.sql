SELECT
    strftime(settlement_date, '%Y-%m') AS month_label, acquirer, merchant_id,
    count(*) AS line_count,
    coalesce(sum(amount) FILTER (line_type = 'SALE'), 0)::DECIMAL(18, 2) AS sales_amount,
    coalesce(sum(amount) FILTER (line_type IS DISTINCT FROM 'SALE'), 0)::DECIMAL(18, 2) AS other_amount,
    coalesce(sum(fee), 0)::DECIMAL(18, 2) AS fees,
    sales_amount + other_amount - fees AS payout,
    median(settlement_date - transaction_date) FILTER (line_type = 'SALE')::DECIMAL(18, 1) AS median_delay_days,
    max(settlement_date - transaction_date) FILTER (line_type = 'SALE')::INTEGER AS max_delay_days
FROM settlement_lines
GROUP BY month_label, acquirer, merchant_id
