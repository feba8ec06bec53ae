-- uses: site_scorecards
SELECT * FROM site_scorecards WHERE month_label = 'all'
