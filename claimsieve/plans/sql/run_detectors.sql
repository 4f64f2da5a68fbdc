-- uses: hits_without_clustering, billing_pattern
SELECT * FROM hits_without_clustering UNION ALL SELECT * FROM billing_pattern
