-- uses: run_detectors
WITH guilty AS (SELECT DISTINCT provider_id FROM investigations WHERE outcome = 'fraud'),
cleared AS (SELECT provider_id FROM investigations WHERE outcome = 'cleared' EXCEPT SELECT * FROM guilty)
SELECT model, count(*) AS n_flagged,
       count(*) FILTER (provider_id IN (SELECT * FROM guilty)) AS n_guilty,
       count(*) FILTER (provider_id IN (SELECT * FROM cleared)) AS n_cleared,
       n_guilty / nullif(n_guilty + n_cleared, 0) AS precision_rate,
       n_guilty / (SELECT nullif(count(*), 0) FROM guilty) AS recall_rate
FROM (SELECT DISTINCT model, provider_id FROM run_detectors)
GROUP BY model
