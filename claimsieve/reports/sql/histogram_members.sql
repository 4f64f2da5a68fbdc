WITH sizes AS (
    SELECT count(DISTINCT member_id) AS n
    FROM claims WHERE provider_id IS NOT NULL AND member_id IS NOT NULL GROUP BY provider_id
),
bins AS (
    SELECT min(n) AS low, max(n) - low AS span, unnest(range(1, 51))::INTEGER AS bin_no
    FROM sizes HAVING count(*) > 0
)
SELECT bin_no, low + span * (bin_no - 1) / 50 AS lower_edge, low + span * bin_no / 50 AS upper_edge,
       (SELECT count(*) FROM sizes
        WHERE bin_no = least(coalesce(50 * (n - low) // nullif(span, 0), 0) + 1, 50)) AS n_providers
FROM bins
