-- uses: claim_features, member_costs, pair_visits, periodic_dates
WITH ratios AS (
    SELECT provider_id,
           avg(is_off_day::INTEGER) AS off_day_share,
           sum(paid_amt * is_expensive::INTEGER)::DOUBLE
               / nullif(sum(paid_amt) FILTER (tier IS NOT NULL), 0)::DOUBLE AS expensive_share,
           avg(paid_amt) FILTER (family IN ('C', 'F', 'I')) AS free_rate
    FROM claim_features
    WHERE paid_amt IS NOT NULL
    GROUP BY provider_id
)
SELECT provider_id, n_lines, cost_per_member, off_day_share, expensive_share, free_rate,
       (SELECT count(*) FROM pair_visits v WHERE v.provider_id = p.provider_id) AS pair_visits,
       (SELECT coalesce(sum(greatest(len(dates) - 2, 0)), 0)::BIGINT
        FROM periodic_dates d WHERE d.provider_id = p.provider_id) AS periodic_excess
FROM (SELECT provider_id, count(*) AS n_lines FROM claims WHERE provider_id IS NOT NULL GROUP BY 1) p
LEFT JOIN ratios USING (provider_id)
LEFT JOIN member_costs USING (provider_id)
