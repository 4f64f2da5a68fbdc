-- uses: grouped_lines
WITH rates AS (
    SELECT peer_grouping, peer_group, detector_mode, judged_as AS family, provider_id,
           count(*) AS n, sum(paid_amt)::DOUBLE / n AS x
    FROM (
        SELECT *, unnest(['pooled', 'per_family']) AS detector_mode, unnest(['X', family]) AS judged_as
        FROM grouped_lines WHERE family IN ('C', 'F', 'I') AND paid_amt IS NOT NULL
    )
    GROUP BY peer_grouping, peer_group, detector_mode, judged_as, provider_id
),
limits AS (
    SELECT * EXCLUDE (q),
           unnest(['p90', 'iqr']) AS outlier_rule,
           unnest([q[3], q[2] + 1.5 * (q[2] - q[1])]) AS upper_limit
    FROM (SELECT peer_grouping, peer_group, detector_mode, family, quantile_cont(x, [0.25, 0.75, 0.9]) AS q
          FROM rates GROUP BY ALL)
)
SELECT peer_grouping, detector_mode, outlier_rule, family, peer_group, provider_id,
       (x - upper_limit) / median(x - upper_limit)
           OVER (PARTITION BY peer_grouping, detector_mode, outlier_rule, family, peer_group) AS score,
       (x - upper_limit) * n AS monetary
FROM rates JOIN limits USING (peer_grouping, peer_group, detector_mode, family)
WHERE x - upper_limit > 1e-10
