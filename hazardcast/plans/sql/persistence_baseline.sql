-- uses: feature_table, holdout_split
SELECT unit, count(*) AS test_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       if(min(label) < max(label), 1 - avg(miss * miss) / var_pop(label), NULL) AS r2
FROM (
    SELECT unit, incidents_next14 AS label, incidents_prev14 - incidents_next14 AS miss
    FROM holdout_split
    JOIN feature_table USING (unit, day)
    WHERE side = 'test'
)
GROUP BY unit
