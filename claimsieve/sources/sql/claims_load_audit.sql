-- uses: delivered_lines
SELECT file_id,
       sum(copies - 1)::BIGINT AS n_resent,
       count(*) FILTER (outcome <> 'header') AS n_lines,
       count(*) FILTER (outcome = 'bad_header') AS n_bad_header,
       count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (outcome = 'bad_value') AS n_bad_value,
       count(*) FILTER (outcome = 'accepted') AS n_accepted
FROM delivered_lines
GROUP BY file_id
