-- uses: weekends_holidays, rising_revenue, seasonality
SELECT * FROM weekends_holidays
UNION ALL SELECT * FROM rising_revenue
UNION ALL SELECT * FROM seasonality
