-- uses: off_day_work
SELECT provider_id, 'Treatments on holidays and weekends' AS model,
       share / avg(share) OVER () AS score, paid AS monetary, 1::DOUBLE AS weight
FROM off_day_work
