-- uses: claim_features
-- What the three standard peer tests compare, and what an excess of 1 is worth.
WITH lines AS (
    SELECT * FROM claim_features
    WHERE provider_id IS NOT NULL AND prov_specialism IS NOT NULL AND paid_amt IS NOT NULL
)
SELECT 'costs' AS test, prov_specialism, provider_id,
       sum(paid_amt)::DOUBLE / count(DISTINCT member_id) AS x, count(DISTINCT member_id)::DOUBLE AS stake
FROM lines WHERE member_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'upcoding', prov_specialism, provider_id,
       sum(if(is_expensive, paid_amt, 0))::DOUBLE / nullif(sum(paid_amt), 0)::DOUBLE,
       sum(if(is_expensive, paid_amt, 0))
FROM lines WHERE tier IS NOT NULL GROUP BY ALL
UNION ALL
SELECT family, prov_specialism, provider_id, sum(paid_amt)::DOUBLE / count(*), count(*)
FROM lines WHERE family IN ('C', 'F', 'I') GROUP BY ALL
