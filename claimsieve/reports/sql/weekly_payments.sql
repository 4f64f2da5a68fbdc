-- uses: daily_payments
WITH days AS (
    SELECT unnest(generate_series(
        min(treatment_date), max(treatment_date) + 6, INTERVAL 1 DAY))::DATE AS week_end
    FROM daily_payments
)
SELECT week_end,
       coalesce(sum(total_paid), 0)::DECIMAL(28, 2) AS total_paid,
       coalesce(sum(total_paid), 0)::DOUBLE / 5 AS per_working_day
FROM days LEFT JOIN daily_payments ON treatment_date BETWEEN week_end - 6 AND week_end
WHERE isodow(week_end) = 3
GROUP BY week_end
