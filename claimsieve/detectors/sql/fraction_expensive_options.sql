-- uses: grouped_lines
WITH shares AS (
    SELECT peer_grouping, peer_group, detector_mode, provider_id,
           sum(if(is_expensive, measure, 0))::DOUBLE AS expensive,
           expensive / nullif(sum(measure), 0)::DOUBLE AS x
    FROM (
        SELECT *, unnest(['number', 'price']) AS detector_mode, unnest([1, paid_amt]) AS measure
        FROM grouped_lines WHERE tier IS NOT NULL AND paid_amt IS NOT NULL
    )
    GROUP BY peer_grouping, peer_group, detector_mode, provider_id
),
limits AS (
    SELECT * EXCLUDE (q),
           unnest(['p90', 'iqr']) AS outlier_rule,
           unnest([q[3], q[2] + 1.5 * (q[2] - q[1])]) AS upper_limit
    FROM (SELECT peer_grouping, peer_group, detector_mode, quantile_cont(x, [0.25, 0.75, 0.9]) AS q
          FROM shares GROUP BY ALL)
)
SELECT peer_grouping, detector_mode, outlier_rule, peer_group, provider_id,
       (x - upper_limit) / median(x - upper_limit)
           OVER (PARTITION BY peer_grouping, detector_mode, outlier_rule, peer_group) AS score,
       if(detector_mode = 'price', (x - upper_limit) * expensive, 0) AS monetary
FROM shares JOIN limits USING (peer_grouping, peer_group, detector_mode)
WHERE x - upper_limit > 1e-13
