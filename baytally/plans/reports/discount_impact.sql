-- uses: gold_discount_analysis
SELECT * EXCLUDE (total_discounted_gross, avg_amount_paid) FROM gold_discount_analysis
