-- uses: feature_table
SELECT entry_id, business_unit AS unit, date_key AS day,
       if(isfinite(l.prediction), l.prediction, NULL) AS prediction,
       CASE
           WHEN f.unit IS NULL THEN 'unmatched'
           WHEN incidents_next14 IS NULL THEN 'open'
           ELSE 'settled'
       END AS status,
       incidents_next14 AS actual,
       if(isfinite(l.prediction), abs(l.prediction - incidents_next14), NULL) AS absolute_error
FROM forecast_log l
LEFT JOIN feature_table f ON f.unit = l.business_unit AND f.day = l.date_key
