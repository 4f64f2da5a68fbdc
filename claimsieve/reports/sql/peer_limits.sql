WITH rates AS (
    SELECT prov_specialism, procedure_code, provider_id, avg(paid_amt) AS x
    FROM claims
    WHERE provider_id IS NOT NULL AND prov_specialism IS NOT NULL
      AND procedure_code IS NOT NULL AND paid_amt IS NOT NULL
    GROUP BY ALL
)
SELECT prov_specialism, procedure_code, unnest(['p90', 'p95', 'iqr']) AS outlier_rule,
       count(*) AS n_providers, min(x) AS min_value, median(x) AS median_value, max(x) AS max_value,
       unnest([quantile_cont(x, 0.9), quantile_cont(x, 0.95),
               2.5 * quantile_cont(x, 0.75) - 1.5 * quantile_cont(x, 0.25)]) AS upper_limit
FROM rates
GROUP BY prov_specialism, procedure_code
