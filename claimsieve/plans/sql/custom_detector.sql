-- uses: combination_codes, periodic_often
SELECT provider_id, 'Paid above tariff' AS model, count(*) / median(count(*)) OVER () AS score,
       sum(paid_amt - list_price)::DOUBLE AS monetary, 1::DOUBLE AS weight
FROM claims JOIN tariff USING (procedure_code)
WHERE provider_id IS NOT NULL AND paid_amt > list_price
GROUP BY provider_id
UNION ALL SELECT * FROM combination_codes
UNION ALL SELECT * FROM periodic_often
