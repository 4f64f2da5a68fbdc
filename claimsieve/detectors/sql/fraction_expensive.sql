-- uses: fraction_expensive_options
SELECT provider_id, peer_group AS prov_specialism, 'Fraction expensive treatments' AS model,
       score, monetary, 1::DOUBLE AS weight
FROM fraction_expensive_options
WHERE peer_grouping = 'specialism' AND detector_mode = 'price' AND outlier_rule = 'p90'
