-- uses: read_claims
SELECT file_id, count(*) AS n_lines, count(DISTINCT provider_id) AS n_providers,
       coalesce(sum(paid_amt), 0)::DECIMAL(28, 2) AS total_paid
FROM read_claims
GROUP BY file_id
