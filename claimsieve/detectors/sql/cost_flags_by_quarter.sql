WITH costs AS (
    SELECT as_of, prov_specialism, provider_id, count(DISTINCT member_id) AS n, sum(paid_amt)::DOUBLE / n AS x
    FROM (
        SELECT *, unnest(['2016-03-31', '2016-06-30', '2016-09-30', '2016-12-31'])::DATE AS as_of FROM claims
    )
    WHERE billing_date <= as_of AND provider_id IS NOT NULL AND member_id IS NOT NULL
      AND paid_amt IS NOT NULL AND prov_specialism IS NOT NULL
    GROUP BY as_of, prov_specialism, provider_id
),
limits AS (
    SELECT as_of, prov_specialism, median(x) AS middle, quantile_cont(x, 0.9) AS upper_limit
    FROM costs GROUP BY ALL
)
SELECT as_of, prov_specialism, provider_id,
       (x - upper_limit) / nullif(abs(upper_limit - middle), 0) AS score,
       (x - upper_limit) * n AS monetary,
       min(as_of) OVER (PARTITION BY prov_specialism, provider_id) AS first_flagged
FROM costs JOIN limits USING (as_of, prov_specialism)
WHERE x - upper_limit > 1e-10
