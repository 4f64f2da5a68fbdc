-- uses: grouped_lines
WITH costs AS (
    SELECT peer_grouping, peer_group, provider_id,
           count(DISTINCT member_id) AS n, sum(paid_amt)::DOUBLE / n AS x
    FROM grouped_lines
    WHERE member_id IS NOT NULL AND paid_amt IS NOT NULL
    GROUP BY peer_grouping, peer_group, provider_id
),
limits AS (
    SELECT peer_grouping, peer_group, q[2] AS middle,
           unnest(['p90', 'p95', 'iqr']) AS outlier_rule,
           unnest([q[4], q[5], q[3] + 1.5 * (q[3] - q[1])]) AS upper_limit
    FROM (SELECT peer_grouping, peer_group, quantile_cont(x, [0.25, 0.5, 0.75, 0.9, 0.95]) AS q
          FROM costs GROUP BY ALL)
)
SELECT peer_grouping, outlier_rule, peer_group, provider_id,
       (x - upper_limit) / nullif(abs(upper_limit - middle), 0) AS score,
       (x - upper_limit) * n AS monetary
FROM costs JOIN limits USING (peer_grouping, peer_group)
WHERE x - upper_limit > 1e-10
