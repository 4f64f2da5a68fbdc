SELECT claims.*,
       CASE WHEN tariff.procedure_code IS NULL THEN 'unlisted'
            WHEN list_price IS NULL THEN 'free' ELSE 'fixed' END AS rate_kind,
       list_price,
       (paid_amt::DECIMAL(19, 2) - list_price)::DECIMAL(19, 2) AS price_gap
FROM claims LEFT JOIN tariff ON claims.procedure_code = tariff.procedure_code
