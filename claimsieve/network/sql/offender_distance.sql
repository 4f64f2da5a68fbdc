-- uses: linked_providers
WITH RECURSIVE reached (provider_id, hops, nearest_offender) USING KEY (provider_id) AS (
    SELECT DISTINCT provider_id, 0, provider_id FROM investigations WHERE outcome = 'fraud'
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_offender)
    FROM reached JOIN linked_providers USING (provider_id)
    WHERE other_id NOT IN (SELECT provider_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM reached
