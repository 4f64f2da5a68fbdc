-- uses: revenue_mix
SELECT provider_id,
       coalesce(sum(share) FILTER (procedure_code = 'A1'), 0) AS share_a1,
       coalesce(sum(share) FILTER (procedure_code = 'A2'), 0) AS share_a2,
       coalesce(sum(share) FILTER (procedure_code = 'A3'), 0) AS share_a3,
       coalesce(sum(share) FILTER (procedure_code = 'B1'), 0) AS share_b1,
       coalesce(sum(share) FILTER (procedure_code = 'B2'), 0) AS share_b2,
       coalesce(sum(share) FILTER (procedure_code = 'B3'), 0) AS share_b3,
       coalesce(sum(share) FILTER (procedure_code = 'C1'), 0) AS share_c1,
       coalesce(sum(share) FILTER (procedure_code = 'C2'), 0) AS share_c2,
       coalesce(sum(share) FILTER (procedure_code = 'C3'), 0) AS share_c3,
       coalesce(sum(share) FILTER (procedure_code = 'D1'), 0) AS share_d1,
       coalesce(sum(share) FILTER (procedure_code = 'D2'), 0) AS share_d2,
       coalesce(sum(share) FILTER (procedure_code = 'E1'), 0) AS share_e1,
       coalesce(sum(share) FILTER (procedure_code = 'E2'), 0) AS share_e2,
       coalesce(sum(share) FILTER (procedure_code = 'F1'), 0) AS share_f1,
       coalesce(sum(share) FILTER (procedure_code = 'F2'), 0) AS share_f2,
       coalesce(sum(share) FILTER (procedure_code = 'G1'), 0) AS share_g1,
       coalesce(sum(share) FILTER (procedure_code = 'H1'), 0) AS share_h1,
       coalesce(sum(share) FILTER (procedure_code = 'I1'), 0) AS share_i1,
       coalesce(sum(share) FILTER (
           NOT regexp_full_match(procedure_code, '[A-C][1-3]|[D-F][12]|[G-I]1')), 0) AS share_other
FROM revenue_mix
GROUP BY provider_id
