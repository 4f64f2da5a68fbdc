WITH limits AS (
    SELECT prov_specialism, procedure_code, quantile_cont(round(paid_amt::DOUBLE * 100), [0.25, 0.75]) AS q,
           q[2] + 1.5 * (q[2] - q[1]) AS fence
    FROM claims JOIN tariff USING (procedure_code)
    WHERE list_price IS NULL
    GROUP BY prov_specialism, procedure_code
)
SELECT claims.*, fence / 100 AS upper_limit
FROM claims JOIN limits USING (prov_specialism, procedure_code)
WHERE round(paid_amt::DOUBLE * 100) > fence
