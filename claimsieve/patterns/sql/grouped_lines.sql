-- uses: claim_features
SELECT 'overall' AS peer_grouping, 0 AS peer_group, * FROM claim_features WHERE provider_id IS NOT NULL
UNION ALL
SELECT 'specialism', prov_specialism, * FROM claim_features
WHERE provider_id IS NOT NULL AND prov_specialism IS NOT NULL
