-- Refreshing month by month must end where one full build does.
-- uses: gold_monthly_summary
SELECT * FROM gold_monthly_summary
