-- uses: freely_billed_options
SELECT provider_id, peer_group AS prov_specialism, family, 'Rate per freely billed procedure' AS model,
       score, monetary, 1::DOUBLE AS weight
FROM freely_billed_options
WHERE peer_grouping = 'specialism' AND detector_mode = 'per_family' AND outlier_rule = 'iqr'
