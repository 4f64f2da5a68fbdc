-- uses: next_batch_date
SELECT next_batch_date.* EXCLUDE (next_batch), billing_cycle,
       CASE billing_cycle
           WHEN 'month_end' THEN last_day(treatment_date)
           WHEN 'week_end' THEN treatment_date + ((12 - isodow(treatment_date)) % 7)::INTEGER
           WHEN 'batch' THEN next_batch
           WHEN 'lag' THEN treatment_date + lag_days
       END AS due_date
FROM next_batch_date LEFT JOIN billing_cycles USING (provider_id)
