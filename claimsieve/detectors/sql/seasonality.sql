-- uses: seasonal_profile
SELECT provider_id, 'Seasonality' AS model,
       abs(avg(deviation)) - 1 AS score, 0::DOUBLE AS monetary, 1::DOUBLE AS weight
FROM seasonal_profile
GROUP BY provider_id
HAVING score > 0
