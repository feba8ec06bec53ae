-- uses: gold_financial_summary
SELECT * EXCLUDE (total_discounted_gross) FROM gold_financial_summary
