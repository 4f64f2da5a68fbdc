-- uses: holidays
SELECT *, CASE WHEN is_off_day THEN paid_amt WHEN NOT is_off_day THEN 0 END::DECIMAL(18, 2) AS off_day_amt
FROM (
    SELECT *,
           substr(procedure_code, 1, 1) AS family,
           TRY_CAST(regexp_extract(substr(procedure_code, 2, 1), '[0-9]') AS INTEGER) AS tier,
           tier > 1 AS is_expensive,
           month(treatment_date)::INTEGER AS month_no,
           (month_no - 1) // 2 AS period_no,
           isodow(treatment_date) > 5
               OR treatment_date IN (SELECT holiday FROM holidays) AS is_off_day
    FROM claims
)
