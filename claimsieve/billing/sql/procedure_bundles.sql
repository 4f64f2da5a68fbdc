WITH RECURSIVE visits AS MATERIALIZED (
    SELECT codes, count(*) AS n
    FROM (
        SELECT list_sort(list(DISTINCT procedure_code)) AS codes
        FROM claims
        WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL
          AND procedure_code IS NOT NULL
        GROUP BY provider_id, member_id, treatment_date
    )
    GROUP BY codes
),
frequent (bundle, n_visits) AS (
    SELECT []::VARCHAR[], sum(n)::BIGINT FROM visits
    UNION ALL
    SELECT list_append(bundle, code), sum(n)::BIGINT
    FROM (SELECT bundle, n, unnest(codes) AS code FROM frequent JOIN visits ON list_has_all(codes, bundle))
    WHERE len(bundle) = 0 OR code > bundle[-1]
    GROUP BY bundle, code
    HAVING 1000 * sum(n) >= (SELECT sum(n) FROM visits)
)
SELECT array_to_string(given.bundle, '+') AS given_codes, added_code,
       len(whole.bundle)::INTEGER AS bundle_size, whole.n_visits,
       whole.n_visits / given.n_visits AS confidence,
       confidence / (added.n_visits / (SELECT sum(n) FROM visits)) AS lift
FROM (SELECT *, unnest(bundle) AS added_code FROM frequent WHERE len(bundle) > 1) whole
JOIN frequent given ON given.bundle = [code FOR code IN whole.bundle IF code <> added_code]
JOIN frequent added ON added.bundle = [added_code]
