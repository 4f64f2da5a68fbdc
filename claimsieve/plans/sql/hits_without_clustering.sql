-- uses: cost_per_member, weekends_holidays, rising_revenue, seasonality
-- uses: combination_codes, fraction_expensive, freely_billed, periodic_often
SELECT * EXCLUDE (prov_specialism) FROM cost_per_member
UNION ALL SELECT * FROM weekends_holidays
UNION ALL SELECT * FROM rising_revenue
UNION ALL SELECT * FROM seasonality
UNION ALL SELECT * FROM combination_codes
UNION ALL SELECT * EXCLUDE (prov_specialism) FROM fraction_expensive
UNION ALL SELECT * EXCLUDE (prov_specialism, family) FROM freely_billed
UNION ALL SELECT * FROM periodic_often
