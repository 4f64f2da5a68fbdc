-- uses: cumulative_revenue
SELECT provider_id, sum(revenue)::DOUBLE / 12 / nullif(avg(slope), 0) AS growth
FROM cumulative_revenue
GROUP BY provider_id
