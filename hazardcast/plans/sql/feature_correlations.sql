-- uses: feature_values
SELECT a.unit, a.feature AS feature_a, b.feature AS feature_b,
       count(a.value + b.value) AS pairs,
       if(regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0,
          corr(a.value, b.value), NULL) AS correlation
FROM feature_values a
JOIN feature_values b ON a.unit = b.unit AND a.day = b.day AND a.feature < b.feature
GROUP BY ALL
