-- uses: run_detectors
WITH flagged AS MATERIALIZED (
    SELECT model, round(max(score), 8) AS score,
           (SELECT bool_or(outcome = 'fraud') FROM investigations
            WHERE provider_id = hits.provider_id AND outcome IN ('fraud', 'cleared')) AS guilty
    FROM run_detectors hits WHERE score IS NOT NULL GROUP BY model, provider_id
),
chosen AS (
    SELECT model, cutoff
    FROM (SELECT DISTINCT model, score AS cutoff FROM flagged WHERE guilty IS NOT NULL)
    JOIN flagged USING (model)
    WHERE score >= cutoff
    GROUP BY model, cutoff
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY sum(2 * guilty::INT - 1) DESC, cutoff DESC) = 1
)
SELECT model, cutoff, count(*) AS n_flagged,
       count(*) FILTER (guilty) AS n_guilty, count(*) FILTER (NOT guilty) AS n_cleared,
       count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND guilty) AS guilty_kept, count(*) FILTER (kept AND NOT guilty) AS cleared_kept
FROM (SELECT *, coalesce(score >= cutoff, true) AS kept FROM flagged LEFT JOIN chosen USING (model))
GROUP BY model, cutoff
