-- uses: member_costs
WITH bins AS (
    SELECT min(cost_per_member) AS low, max(cost_per_member) - low AS span,
           unnest(range(1, 51))::INTEGER AS bin_no
    FROM member_costs HAVING count(*) > 0
)
SELECT bin_no, low + span * (bin_no - 1) / 50 AS lower_edge, low + span * bin_no / 50 AS upper_edge,
       (SELECT count(*) FROM member_costs WHERE bin_no = least(
           coalesce(floor(50 * (cost_per_member - low) / nullif(span, 0) + 1e-11), 0) + 1, 50)) AS n_providers
FROM bins
