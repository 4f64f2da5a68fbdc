-- uses: member_costs, dbscan
WITH costs AS (
    SELECT provider_id, cluster_id AS peer_group, n_members AS n, cost_per_member AS x
    FROM member_costs JOIN dbscan USING (provider_id)
    WHERE cluster_id >= 0
),
limits AS (
    SELECT peer_group, q[2] AS middle,
           unnest(['p90', 'p95', 'iqr']) AS outlier_rule,
           unnest([q[4], q[5], q[3] + 1.5 * (q[3] - q[1])]) AS upper_limit
    FROM (SELECT peer_group, quantile_cont(x, [0.25, 0.5, 0.75, 0.9, 0.95]) AS q FROM costs GROUP BY ALL)
)
SELECT outlier_rule, provider_id, peer_group,
       (x - upper_limit) / nullif(abs(upper_limit - middle), 0) AS score,
       (x - upper_limit) * n AS monetary
FROM costs JOIN limits USING (peer_group)
WHERE x - upper_limit > 1e-10
