-- uses: dbscan, pattern_distances
WITH providers AS MATERIALIZED (
    SELECT provider_id, unnest(['learned', 'specialism']) AS peer_grouping,
           unnest([cluster_id, prov_specialism]) AS own, unnest([prov_specialism, cluster_id]) AS other
    FROM dbscan JOIN (
        SELECT provider_id, prov_specialism FROM claims WHERE prov_specialism IS NOT NULL
        GROUP BY provider_id, prov_specialism
        QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, prov_specialism) = 1
    ) USING (provider_id)
    WHERE cluster_id >= 0
),
pairs AS MATERIALIZED (
    SELECT a.*, b.own AS towards, a.own = b.own AS together, a.other = b.other AS together_there,
           distance * distance AS squared
    FROM pattern_distances JOIN providers a USING (provider_id)
    JOIN providers b ON b.provider_id = other_id AND b.peer_grouping = a.peer_grouping
    WHERE space = 'scaled' AND a.provider_id <> other_id
),
widths AS (
    SELECT peer_grouping, own,
           avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL) AS silhouette
    FROM (
        SELECT peer_grouping, own, min(mean) FILTER (towards = own) AS a, min(mean) FILTER (towards <> own) AS b
        FROM (SELECT peer_grouping, provider_id, own, towards, avg(squared) AS mean FROM pairs GROUP BY ALL)
        GROUP BY peer_grouping, own, provider_id
    )
    GROUP BY peer_grouping, own
),
rand AS (
    SELECT avg((together AND together_there)::INT) AS observed, avg(together::INT) AS p,
           avg(together_there::INT) AS q
    FROM pairs WHERE peer_grouping = 'learned'
)
SELECT peer_grouping, own AS peer_group, sum(n)::BIGINT AS n_providers, silhouette,
       first(other ORDER BY n DESC, other) AS best_match, max(n) AS n_matched,
       (SELECT coalesce((observed - p * q) / nullif((p + q) / 2 - p * q, 0), 1) FROM rand) AS agreement
FROM (SELECT peer_grouping, own, other, count(*) AS n FROM providers GROUP BY ALL)
LEFT JOIN widths USING (peer_grouping, own)
GROUP BY peer_grouping, own, silhouette
