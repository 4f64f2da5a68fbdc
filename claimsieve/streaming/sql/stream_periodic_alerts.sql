-- uses: periodic_dates
SELECT provider_id, member_id, len(dates) AS n_dates, dates[3] AS first_excess_date,
       23::DOUBLE * (len(dates) - 2) AS monetary
FROM periodic_dates
WHERE len(dates) > 2
