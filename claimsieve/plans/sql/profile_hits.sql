-- uses: settings_validation, cost_per_member_options, cost_per_member_learned_peers, billing_pattern
-- uses: weekends_holidays, weekends_holidays_all, rising_revenue, seasonality, combination_codes
-- uses: fraction_expensive_options, freely_billed_options, periodic_dates
WITH periodic AS (
    SELECT max_number, provider_id, sum(len(dates) - max_number)::DOUBLE AS excess,
           excess / median(excess) OVER (PARTITION BY max_number) AS score, 23 * excess AS monetary
    FROM periodic_dates JOIN (SELECT DISTINCT max_number FROM detector_settings) ON len(dates) > max_number
    GROUP BY max_number, provider_id
),
variants AS (
    SELECT 'costs' AS detector, * FROM cost_per_member_options
    UNION ALL BY NAME SELECT 'costs' AS detector, 'learned' AS peer_grouping, *
        FROM cost_per_member_learned_peers
    UNION ALL BY NAME SELECT 'billing' AS detector, * FROM billing_pattern
    UNION ALL BY NAME SELECT 'weekends' AS detector, 'too_many' AS detector_mode, * FROM weekends_holidays
    UNION ALL BY NAME SELECT 'weekends' AS detector, 'all' AS detector_mode, * FROM weekends_holidays_all
    UNION ALL BY NAME SELECT 'increasing_revenue' AS detector, * FROM rising_revenue
    UNION ALL BY NAME SELECT 'seasonality' AS detector, * FROM seasonality
    UNION ALL BY NAME SELECT 'combination' AS detector, * FROM combination_codes
    UNION ALL BY NAME SELECT 'fraction_expensive' AS detector, * FROM fraction_expensive_options
    UNION ALL BY NAME SELECT 'freely_billed' AS detector, * FROM freely_billed_options
    UNION ALL BY NAME SELECT 'periodic_often' AS detector, * FROM periodic
)
SELECT profile_name, provider_id, score, monetary, s.weight
FROM detector_settings s
JOIN settings_validation USING (profile_name, detector)
JOIN variants v USING (detector)
WHERE runnable
  AND (v.peer_grouping = s.peer_grouping AND v.outlier_rule = s.outlier_rule
       AND v.detector_mode = s.detector_mode AND v.max_number = s.max_number) IS NOT FALSE
