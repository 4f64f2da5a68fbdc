WITH valued AS (
    SELECT *, avg(paid_amt) OVER (PARTITION BY prov_specialism) AS mean_line,
           avg(paid_amt) OVER (PARTITION BY prov_specialism, procedure_code) AS mean_of_code
    FROM claims
    WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND paid_amt IS NOT NULL
      AND prov_specialism IS NOT NULL
),
costs AS (
    SELECT prov_specialism, provider_id, count(DISTINCT member_id) AS n_members,
           (sum(sum(paid_amt)) OVER peers)::DOUBLE / sum(n_members) OVER peers AS peer_cost,
           sum(mean_line) / n_members AS cost_at_volume, sum(mean_of_code) / n_members AS cost_at_mix,
           sum(paid_amt)::DOUBLE / n_members AS own_cost
    FROM valued
    GROUP BY prov_specialism, provider_id
    WINDOW peers AS (PARTITION BY prov_specialism)
)
SELECT costs.*, ['none', 'volume', 'mix', 'price'][list_position(rises, list_max(rises))] AS main_driver
FROM costs, LATERAL (
    SELECT [0, round(cost_at_volume - peer_cost, 6), round(cost_at_mix - cost_at_volume, 6),
            round(own_cost - cost_at_mix, 6)] AS rises
)
