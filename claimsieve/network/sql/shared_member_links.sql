WITH memberships AS (
    SELECT *, count(*) OVER (PARTITION BY provider_id) AS n
    FROM (SELECT DISTINCT provider_id, member_id FROM claims
          WHERE provider_id IS NOT NULL AND member_id IS NOT NULL)
)
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM memberships a JOIN memberships b ON a.member_id = b.member_id AND a.provider_id < b.provider_id
GROUP BY a.provider_id, b.provider_id, a.n, b.n
HAVING count(*) >= 3 AND 20 * count(*) >= greatest(a.n, b.n)
