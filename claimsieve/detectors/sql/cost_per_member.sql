-- uses: cost_per_member_options
SELECT provider_id, peer_group AS prov_specialism, 'Costs per patient' AS model,
       score, monetary, 1::DOUBLE AS weight
FROM cost_per_member_options
WHERE peer_grouping = 'specialism' AND outlier_rule = 'p90'
