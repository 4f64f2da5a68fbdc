-- uses: specialism_costs, cost_per_member
SELECT prov_specialism, count(*) AS n_providers,
       min(cost) AS min_cost, median(cost) AS median_cost,
       quantile_cont(cost, 0.9) AS upper_limit, max(cost) AS max_cost,
       count(model) AS n_flagged, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       coalesce(sum(monetary), 0) AS monetary
FROM specialism_costs LEFT JOIN cost_per_member USING (prov_specialism, provider_id)
GROUP BY prov_specialism
