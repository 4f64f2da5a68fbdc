-- uses: read_claims, peer_measures, rule_counts, off_day_work, growth_ratios, seasonal_profile
-- uses: revenue_mix, pca_project, standardize, dbscan, cluster_profiles
-- The definitions that are used give the baseline. Those in braces see the delivered lines too.
WITH claims AS (SELECT * FROM claims UNION ALL SELECT * EXCLUDE (file_id, line_no) FROM read_claims),
limits AS (
    SELECT test, prov_specialism, median(x) AS middle, quantile_cont(x, [0.25, 0.75, 0.9]) AS q,
           if(test IN ('costs', 'upcoding'), q[3], q[2] + 1.5 * (q[2] - q[1])) AS upper_limit
    FROM peer_measures GROUP BY test, prov_specialism
),
scales AS (
    SELECT test, prov_specialism, upper_limit,
           if(test = 'costs', nullif(abs(upper_limit - middle), 0),
              median(x - upper_limit) FILTER (x - upper_limit > 1e-11)) AS scale
    FROM peer_measures JOIN limits USING (test, prov_specialism)
    GROUP BY test, prov_specialism, upper_limit, middle
),
off_days AS (
    SELECT threshold, avg(share) FILTER (share > threshold) AS scale
    FROM (SELECT *, avg(share) OVER () + 2 * stddev_samp(share) OVER () AS threshold FROM off_day_work)
    GROUP BY threshold
),
axes AS (SELECT provider_id, unnest([1, 2, 3]) AS axis, unnest([pc1, pc2, pc3]) AS pc FROM pca_project),
loadings AS (
    SELECT axis, procedure_code, any_value(spread) AS spread,
           sum(share * pc) / any_value(n * spread * spread) AS loading, sum(share / n) AS mean_share
    FROM revenue_mix JOIN axes USING (provider_id)
    JOIN (SELECT axis, count(*) AS n, nullif(stddev_pop(pc), 0) AS spread FROM axes GROUP BY axis) USING (axis)
    GROUP BY axis, procedure_code
),
places AS (
    SELECT provider_id, list(pc ORDER BY axis) AS p, list(coalesce(pc / spread, 0) ORDER BY axis) AS z
    FROM (
        SELECT provider_id, axis, origins.spread, coalesce(sum(share * loading), 0) - origin AS pc
        FROM ({{revenue_mix}})
        CROSS JOIN (SELECT axis, spread, coalesce(sum(mean_share * loading), 0) AS origin
                    FROM loadings GROUP BY axis, spread) origins
        LEFT JOIN loadings USING (axis, procedure_code)
        GROUP BY provider_id, axis, origins.spread, origin
    )
    GROUP BY provider_id
)
SELECT provider_id, (x - upper_limit) / scale AS score, (x - upper_limit) * stake AS monetary, 1::DOUBLE AS weight
FROM ({{peer_measures}}) JOIN scales USING (test, prov_specialism) WHERE x - upper_limit > 1e-11
UNION ALL
SELECT provider_id, n / scale, n * loss, 1
FROM ({{rule_counts}}) LEFT JOIN (SELECT loss, median(n) AS scale FROM rule_counts GROUP BY loss) USING (loss)
UNION ALL
SELECT provider_id, share / scale, paid * (share - threshold), 1
FROM ({{off_day_work}}), off_days WHERE share > threshold
UNION ALL
SELECT provider_id, (growth - 1) / spread - 2 AS score, 0, 2
FROM ({{growth_ratios}}), (SELECT nullif(stddev_pop(growth), 0) AS spread FROM growth_ratios) WHERE score > 0
UNION ALL
SELECT provider_id, abs(avg((own_share - usual) / nullif(usual, 0) / uncertainty)) - 1 AS score, 0, 1
FROM ({{seasonal_profile}})
JOIN (SELECT DISTINCT period_no, population_share AS usual FROM seasonal_profile) USING (period_no)
GROUP BY provider_id HAVING score > 0
UNION ALL
SELECT provider_id, list_distance(p, [centre1, centre2, centre3]) / nullif(3 * radius, 0), 0, 0.5
FROM places, cluster_profiles
WHERE NOT EXISTS (SELECT 1 FROM standardize JOIN dbscan USING (provider_id)
                  WHERE point_kind = 'core' AND list_distance(z, [z1, z2, z3]) <= 0.5)
QUALIFY row_number() OVER (
    PARTITION BY provider_id ORDER BY list_distance(p, [centre1, centre2, centre3]), cluster_id) = 1
