SELECT *,
       (SELECT min(batch_date) FROM billing_batches b
        WHERE b.provider_id = claims.provider_id AND batch_date > treatment_date) AS next_batch
FROM claims
