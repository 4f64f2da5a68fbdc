SELECT provider_id, model,
       if(isfinite(score), score, NULL) AS score,
       if(isfinite(monetary), monetary, NULL) AS monetary,
       if(isfinite(weight), weight, NULL) AS weight
FROM scenario_hits
