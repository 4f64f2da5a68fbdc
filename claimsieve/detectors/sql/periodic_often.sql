-- uses: periodic_dates
SELECT provider_id, 'Periodic treatment too often' AS model,
       excess / median(excess) OVER () AS score, 23 * excess AS monetary, 1::DOUBLE AS weight
FROM (
    SELECT provider_id, sum(len(dates) - 2)::DOUBLE AS excess
    FROM periodic_dates WHERE len(dates) > 2 GROUP BY provider_id
)
