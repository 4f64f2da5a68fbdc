-- uses: pair_visits, periodic_dates
SELECT provider_id, 34 AS loss, count(*)::DOUBLE AS n FROM pair_visits GROUP BY provider_id
UNION ALL
SELECT provider_id, 23, sum(len(dates) - 2) FROM periodic_dates WHERE len(dates) > 2 GROUP BY provider_id
