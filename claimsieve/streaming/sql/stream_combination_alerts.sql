-- uses: pair_visits
SELECT *, 34::DOUBLE AS monetary FROM pair_visits
