-- uses: run_detectors
WITH flagged AS (SELECT model, list(DISTINCT provider_id) AS providers FROM run_detectors GROUP BY model)
SELECT a.model AS model_a, b.model AS model_b, len(a.providers) AS n_a, len(b.providers) AS n_b,
       len(list_intersect(a.providers, b.providers)) AS n_both,
       n_both / (n_a + n_b - n_both) AS overlap
FROM flagged a JOIN flagged b ON a.model < b.model
