-- uses: pair_visits
SELECT provider_id, 'Combination codes' AS model,
       count(*) / median(count(*)) OVER () AS score, 34::DOUBLE * count(*) AS monetary, 1::DOUBLE AS weight
FROM pair_visits
GROUP BY provider_id
