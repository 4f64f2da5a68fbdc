-- uses: pattern_distances
SELECT provider_id,
       nearest[5] AS core_distance,
       if(len(nearest) >= 5, list_avg(nearest[2:5]), NULL) AS mean_distance
FROM (
    SELECT provider_id, list(distance ORDER BY distance) AS nearest
    FROM pattern_distances WHERE space = 'scaled' GROUP BY provider_id
)
