-- uses: run_detectors
-- Step 1 judges the standard weights. Each later step takes the best change of a single weight,
-- for as long as that is an improvement.
WITH RECURSIVE models AS (
    SELECT unnest(['Costs per patient', 'Billing pattern', 'Treatments on holidays and weekends',
                   'Rising revenue', 'Seasonality', 'Combination codes', 'Fraction expensive treatments',
                   'Rate per freely billed procedure', 'Periodic treatment too often']) AS model,
           unnest([1, 0.5, 1, 2, 1, 1, 1, 1, 1])::DOUBLE AS standard_weight,
           unnest(range(1, 10)) AS slot
),
judged AS MATERIALIZED (
    SELECT provider_id, bool_or(outcome = 'fraud') AS guilty
    FROM investigations WHERE outcome IN ('fraud', 'cleared') GROUP BY provider_id
),
climb (step, weights, quality) AS (
    SELECT 0, list(standard_weight ORDER BY slot), NULL::DOUBLE FROM models
    UNION ALL (
        WITH trials AS MATERIALIZED (
            SELECT step, quality, [slot, tried] AS trial,
                   if(step = 0, weights, weights[:slot - 1] || [tried] || weights[slot + 1:]) AS weights
            FROM climb, models, unnest([0, 0.5, 1, 2, 4]::DOUBLE[]) AS allowed(tried)
        ),
        totals AS (
            SELECT trial, provider_id,
                   coalesce(40 * severity / nullif(max(severity) OVER peers, 0), 0)
                       + coalesce(40 * money / nullif(max(money) OVER peers, 0), 0)
                       + 20 * n_flags / max(n_flags) OVER peers AS total
            FROM (
                SELECT trial, provider_id, coalesce(sum(monetary), 0) AS money, count(*) AS n_flags,
                       sum(score * weights[slot])
                           / nullif(sum(weights[slot]) FILTER (score IS NOT NULL), 0) AS severity
                FROM trials, run_detectors JOIN models USING (model)
                GROUP BY trial, provider_id
            )
            WINDOW peers AS (PARTITION BY trial)
        ),
        scored AS MATERIALIZED (
            SELECT trial, guilty, round(coalesce(total, 0), 8) AS total
            FROM (SELECT * FROM trials, judged) LEFT JOIN totals USING (trial, provider_id)
        )
        SELECT step + 1, weights, reached
        FROM trials JOIN (
            SELECT trial, avg((sign(a.total - b.total) + 1) / 2) AS reached
            FROM scored a JOIN scored b USING (trial) WHERE a.guilty AND NOT b.guilty GROUP BY trial
        ) USING (trial)
        WHERE step = 0 OR reached > quality
        QUALIFY row_number() OVER (ORDER BY reached DESC, trial) = 1
    )
)
SELECT model, standard_weight,
       (SELECT max_by(weights, step) FROM climb)[slot] AS tuned_weight,
       (SELECT min(quality) FROM climb) AS standard_quality,
       (SELECT max(quality) FROM climb) AS tuned_quality
FROM models
