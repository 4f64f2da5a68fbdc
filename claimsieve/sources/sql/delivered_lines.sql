WITH split AS (
    SELECT file_id, line_no, copies,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT file_id, line_no, min(line_text) AS line_text, count(*) AS copies
          FROM claim_files GROUP BY ALL)
),
headers AS (
    SELECT file_id, len(fields) AS n_fields, [list_position(fields, name) FOR name IN wanted] AS positions
    FROM (
        SELECT *, ['Member_ID', 'Provider_ID', 'Procedure_code', 'Paid_amt',
                   'Treatment_date', 'Billing_date', 'Prov_specialism', 'Billing_party'] AS wanted
        FROM split WHERE line_no = 0
    )
    WHERE list_sort([field FOR field IN fields IF list_contains(wanted, field)]) = list_sort(wanted)
)
SELECT file_id, line_no, copies, v,
       CASE WHEN line_no = 0 THEN 'header'
            WHEN n_fields IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM n_fields THEN 'bad_shape'
            WHEN NOT regexp_full_match(v[1], '[0-9]{1,18}')
              OR NOT regexp_full_match(v[2], '[0-9]{1,18}')
              OR NOT regexp_full_match(v[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
              OR NOT regexp_full_match(v[7], '[0-9]{1,9}')
              OR len([day FOR day IN v[5:6]
                      IF NOT regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         OR day IS DISTINCT FROM TRY_CAST(day AS DATE)::VARCHAR]) > 0 THEN 'bad_value'
            ELSE 'accepted' END AS outcome
FROM (SELECT *, [fields[place] FOR place IN positions] AS v FROM split LEFT JOIN headers USING (file_id))
