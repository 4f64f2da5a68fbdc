-- uses: pattern_distances
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT space, eps::DOUBLE AS eps, provider_id, other_id,
           count(*) OVER (PARTITION BY space, eps, provider_id) >= 5 AS is_core
    FROM pattern_distances
    JOIN (VALUES ('scaled', 0.125), ('scaled', 0.25), ('scaled', 0.5), ('plain', 2)) t (space, eps)
        USING (space)
    WHERE distance <= eps
),
reached (space, eps, provider_id, root) USING KEY (space, eps, provider_id) AS (
    SELECT DISTINCT space, eps, provider_id, provider_id FROM neighbours WHERE is_core
    UNION ALL
    SELECT n.space, n.eps, other_id, min(r.root)
    FROM reached r
    JOIN neighbours n USING (space, eps, provider_id)
    LEFT JOIN recurring.reached known
        ON known.space = n.space AND known.eps = n.eps AND known.provider_id = other_id
    WHERE is_core AND (known.root IS NULL OR r.root < known.root)
    GROUP BY n.space, n.eps, other_id
)
SELECT space, eps, provider_id, root,
       CASE WHEN is_core THEN 'core' WHEN root IS NOT NULL THEN 'border' ELSE 'noise' END AS point_kind
FROM (SELECT * FROM neighbours WHERE provider_id = other_id)
LEFT JOIN reached USING (space, eps, provider_id)
