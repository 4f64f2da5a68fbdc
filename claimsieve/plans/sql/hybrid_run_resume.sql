-- uses: hits_without_clustering
SELECT *,
       coalesce(40 * weighted_score / nullif(max(weighted_score) OVER peers, 0), 0)
           + coalesce(40 * monetary / nullif(max(monetary) OVER peers, 0), 0)
           + 20 * n_flags / max(n_flags) OVER peers AS total_score
FROM (
    SELECT provider_id,
           sum(score * weight) / nullif(sum(weight) FILTER (score IS NOT NULL), 0) AS weighted_score,
           coalesce(sum(monetary), 0) AS monetary,
           count(*) AS n_flags
    FROM hits_without_clustering
    GROUP BY provider_id
)
WINDOW peers AS ()
