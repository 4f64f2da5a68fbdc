-- uses: cumulative_revenue
WITH series AS MATERIALIZED (
    SELECT provider_id, month_no, coalesce(revenue * 100, 0)::HUGEINT AS cents,
           count(*) OVER whole AS n, sum(cents) OVER whole AS total,
           count(*) OVER so_far AS k, sum(cents) OVER so_far AS early
    FROM (
        SELECT provider_id, unnest(generate_series(min(month_no), max(month_no)))::INTEGER AS month_no
        FROM cumulative_revenue GROUP BY provider_id
    ) LEFT JOIN cumulative_revenue USING (provider_id, month_no)
    WINDOW whole AS (PARTITION BY provider_id), so_far AS (PARTITION BY provider_id ORDER BY month_no)
),
steps AS (
    -- Up to a constant, a step's squared errors are minus this fraction; 1663200 cancels its denominator.
    SELECT provider_id, month_no + 1 AS step_month,
           early / k / 100 AS mean_before, (total - early) / (n - k) / 100 AS mean_after
    FROM (SELECT *, early * early * (n - k) + (total - early) * (total - early) * k AS numerator FROM series)
    WHERE k < n
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY numerator * (1663200 // (k * (n - k))) DESC, k) = 1
)
SELECT provider_id, count(*)::INTEGER AS n_months, regr_slope(y, month_no) AS slope,
       if(min(y) < max(y), regr_r2(y, month_no), NULL) AS line_fit,
       step_month, mean_before, mean_after,
       if(min(y) < max(y),
          1 - avg(pow(y - if(month_no < step_month, mean_before, mean_after), 2)) / var_pop(y), NULL) AS step_fit
FROM (SELECT *, cents / 100 AS y FROM series) JOIN steps USING (provider_id)
GROUP BY provider_id, step_month, mean_before, mean_after
