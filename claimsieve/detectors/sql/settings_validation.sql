SELECT profile_name, detector, verdict, bool_and(verdict = 'ok') OVER (PARTITION BY profile_name) AS runnable
FROM (
    SELECT *, CASE
        WHEN detector NOT IN ('costs', 'billing', 'weekends', 'increasing_revenue', 'seasonality',
                              'combination', 'fraction_expensive', 'freely_billed', 'periodic_often')
            THEN 'unknown_detector'
        WHEN weight IS NULL OR weight < 0 OR NOT isfinite(weight) THEN 'bad_weight'
        WHEN CASE detector
            WHEN 'costs' THEN peer_grouping IN ('overall', 'specialism', 'learned')
                AND outlier_rule IN ('p90', 'p95', 'iqr')
            WHEN 'weekends' THEN detector_mode IN ('all', 'too_many')
            WHEN 'fraction_expensive' THEN peer_grouping IN ('overall', 'specialism')
                AND outlier_rule IN ('p90', 'iqr') AND detector_mode IN ('number', 'price')
            WHEN 'freely_billed' THEN peer_grouping IN ('overall', 'specialism')
                AND outlier_rule IN ('p90', 'iqr') AND detector_mode IN ('pooled', 'per_family')
            WHEN 'periodic_often' THEN max_number >= 0
            ELSE true END THEN 'ok'
        ELSE 'bad_option' END AS verdict
    FROM detector_settings
)
