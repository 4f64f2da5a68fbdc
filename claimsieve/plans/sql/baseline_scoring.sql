-- uses: baseline_hits, standard_totals
SELECT *, row_number() OVER (ORDER BY round(total_score, 8) DESC, provider_id) AS risk_rank
FROM (
    SELECT *,
           coalesce(40 * weighted_score / (SELECT nullif(max(weighted_score), 0) FROM standard_totals), 0)
               + coalesce(40 * monetary / (SELECT nullif(max(monetary), 0) FROM standard_totals), 0)
               + coalesce(20 * n_flags / (SELECT max(n_flags) FROM standard_totals), 0) AS total_score
    FROM (
        SELECT provider_id, sum(score * weight) / sum(weight) FILTER (score IS NOT NULL) AS weighted_score,
               sum(monetary) AS monetary, count(*) AS n_flags
        FROM baseline_hits GROUP BY provider_id
    )
)
