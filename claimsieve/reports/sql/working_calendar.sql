SELECT calendar_date,
       (isodow(calendar_date) - 1)::INTEGER AS weekday_no,
       calendar_date IN ('2016-01-01', '2016-08-10', '2016-11-25', '2016-12-25') AS is_holiday,
       weekday_no < 5 AND NOT is_holiday AS is_working_day,
       count(treatment_date) AS n_lines,
       count(DISTINCT provider_id) AS n_providers
FROM (SELECT DATE '2016-01-01' + range::INTEGER AS calendar_date FROM range(366))
LEFT JOIN claims ON treatment_date = calendar_date
GROUP BY calendar_date
