-- uses: off_day_work
SELECT provider_id, 'Treatments on holidays and weekends' AS model,
       share / avg(share) OVER () AS score, paid * (share - threshold) AS monetary, 1::DOUBLE AS weight
FROM (SELECT *, avg(share) OVER () + 2 * stddev_samp(share) OVER () AS threshold FROM off_day_work)
WHERE share > threshold
