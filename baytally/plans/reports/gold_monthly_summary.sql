-- uses: site_scorecards
SELECT * FROM site_scorecards WHERE month_label IS DISTINCT FROM 'all'
