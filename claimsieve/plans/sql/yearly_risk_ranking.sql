WITH dated AS MATERIALIZED (
    SELECT *, year(treatment_date)::INTEGER AS treatment_year,
           isodow(treatment_date) > 5
               OR strftime(treatment_date, '%m-%d') IN ('01-01', '08-10', '11-25', '12-25') AS is_off
    FROM claims WHERE treatment_date IS NOT NULL
),
ranked AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT treatment_year FROM dated) years, LATERAL (
        WITH claims AS (
            SELECT * EXCLUDE (treatment_year, is_off) FROM dated WHERE treatment_year = years.treatment_year
        ),
        holidays AS (SELECT DISTINCT treatment_date AS holiday FROM dated WHERE is_off)
        SELECT * FROM ({{hybrid_risk_ranking}})
    )
)
SELECT ranked.*,
       (SELECT count(paid_amt) FROM dated
        WHERE is_off AND provider_id = ranked.provider_id
          AND treatment_year = ranked.treatment_year) AS off_day_lines,
       before.risk_rank AS previous_rank
FROM ranked
LEFT JOIN ranked before
    ON before.provider_id = ranked.provider_id AND before.treatment_year = ranked.treatment_year - 1
