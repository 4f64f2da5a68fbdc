-- uses: finite_hits
SELECT model, count(*) AS n_hits, count(DISTINCT provider_id) AS n_providers,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       coalesce(sum(monetary), 0) AS monetary
FROM finite_hits
GROUP BY model
