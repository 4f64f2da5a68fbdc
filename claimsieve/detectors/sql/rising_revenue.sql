-- uses: growth_ratios
SELECT provider_id, 'Rising revenue' AS model,
       (growth - 1) / nullif(stddev_pop(growth) OVER (), 0) - 2 AS score,
       0::DOUBLE AS monetary, 2::DOUBLE AS weight
FROM growth_ratios
QUALIFY score > 0
