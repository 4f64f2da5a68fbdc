-- uses: linked_providers
WITH RECURSIVE reached AS (
    SELECT provider_id, provider_id AS origin FROM linked_providers
    UNION
    SELECT other_id, origin FROM reached JOIN linked_providers USING (provider_id)
)
SELECT provider_id, min(origin) AS ring_id, count(*) AS ring_size, n_links
FROM reached
JOIN (SELECT provider_id, count(*) AS n_links FROM linked_providers GROUP BY ALL) USING (provider_id)
GROUP BY provider_id, n_links
