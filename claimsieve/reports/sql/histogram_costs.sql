-- uses: specialism_costs
WITH bins AS (
    SELECT prov_specialism, min(cost) AS low, max(cost) - low AS span, unnest(range(1, 51))::INTEGER AS bin_no
    FROM specialism_costs GROUP BY prov_specialism
)
SELECT prov_specialism, bin_no,
       low + span * (bin_no - 1) / 50 AS lower_edge, low + span * bin_no / 50 AS upper_edge,
       count(*) FILTER (
           bin_no = least(coalesce(floor(50 * (cost - low) / nullif(span, 0) + 1e-11), 0) + 1, 50)
       ) AS n_providers
FROM bins JOIN specialism_costs USING (prov_specialism)
GROUP BY prov_specialism, bin_no, low, span
