-- uses: revenue_mix
-- Squaring the scatter matrix twenty times leaves only its leading component, as v * v'. That
-- component is then subtracted from the matrix, and the next one is found in the same way.
WITH RECURSIVE centred AS MATERIALIZED (
    SELECT provider_id, procedure_code AS code,
           coalesce(share, 0) - avg(coalesce(share, 0)) OVER (PARTITION BY procedure_code) AS x
    FROM (
        SELECT provider_id, unnest((SELECT list(DISTINCT procedure_code) FROM revenue_mix)) AS procedure_code
        FROM (SELECT DISTINCT provider_id FROM revenue_mix)
    ) LEFT JOIN revenue_mix USING (provider_id, procedure_code)
),
powers (step, i, j, scatter, power) AS (
    SELECT 0, a.code, b.code, sum(a.x * b.x), sum(a.x * b.x)
    FROM centred a JOIN centred b USING (provider_id)
    GROUP BY a.code, b.code
    UNION ALL
    SELECT step + 1, i, j, rest, if(step % 21 = 20, rest, squared / nullif(trace, 0))
    FROM (
        SELECT *,
               sum(squared) FILTER (i = j) OVER () AS trace,
               scatter - if(step % 21 = 20, power * sum(scatter * power) OVER (), 0) AS rest
        FROM (
            SELECT a.step, a.i, b.j, sum(a.power * b.power) AS squared,
                   max(a.scatter) FILTER (a.j = b.j) AS scatter,
                   max(a.power) FILTER (a.j = b.j) AS power
            FROM powers a JOIN powers b ON a.j = b.i
            WHERE a.step < 3 * 21 - 1
            GROUP BY a.step, a.i, b.j
        )
    )
),
loadings AS (
    SELECT step // 21 AS axis, i AS code, power / sqrt(largest) AS loading
    FROM powers
    JOIN (
        SELECT step, j, power AS largest FROM powers WHERE step % 21 = 20 AND i = j
        QUALIFY row_number() OVER (PARTITION BY step ORDER BY round(power, 10) DESC, j) = 1
    ) USING (step, j)
)
SELECT provider_id,
       coalesce(sum(x * loading) FILTER (axis = 0), 0) AS pc1,
       coalesce(sum(x * loading) FILTER (axis = 1), 0) AS pc2,
       coalesce(sum(x * loading) FILTER (axis = 2), 0) AS pc3
FROM centred JOIN loadings USING (code)
GROUP BY provider_id
