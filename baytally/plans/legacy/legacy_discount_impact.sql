-- uses: legacy_discount_analysis
SELECT * EXCLUDE (avg_charge) FROM legacy_discount_analysis
