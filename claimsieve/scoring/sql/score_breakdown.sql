-- uses: finite_hits, total_score
SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY round(points, 8) DESC, model)::INTEGER AS reason_rank
FROM (
    SELECT provider_id, model, n_hits,
           coalesce(40 * severity / (SELECT nullif(max(weighted_score), 0) FROM total_score), 0) AS severity_points,
           coalesce(40 * money / (SELECT nullif(max(monetary), 0) FROM total_score), 0) AS money_points,
           20 * n_hits / (SELECT max(n_flags) FROM total_score) AS flag_points
    FROM (
        SELECT provider_id, model, count(*) AS n_hits, sum(monetary) AS money,
               sum(score * weight) / nullif(
                   sum(sum(weight) FILTER (score IS NOT NULL)) OVER (PARTITION BY provider_id), 0) AS severity
        FROM finite_hits GROUP BY provider_id, model
    )
), LATERAL (SELECT severity_points + money_points + flag_points AS points)
