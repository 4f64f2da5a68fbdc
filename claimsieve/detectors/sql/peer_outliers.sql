WITH members AS (
    SELECT prov_specialism, member_id,
           sum(paid_amt)::DECIMAL(28, 2) AS total_paid, (total_paid * 100)::DOUBLE AS cents
    FROM claims
    WHERE member_id IS NOT NULL AND prov_specialism IS NOT NULL AND paid_amt IS NOT NULL
    GROUP BY prov_specialism, member_id
),
limits AS (
    SELECT prov_specialism, q[2] AS middle, q[3] + 1.5 * (q[3] - q[1]) AS fence
    FROM (SELECT prov_specialism, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q FROM members GROUP BY ALL)
)
SELECT prov_specialism, member_id, total_paid,
       fence / 100 AS upper_limit,
       (cents - fence) / nullif(abs(fence - middle), 0) AS spread_score,
       (cents - fence) / median(cents - fence) OVER (PARTITION BY prov_specialism) AS excess_score
FROM members JOIN limits USING (prov_specialism)
WHERE cents > fence
