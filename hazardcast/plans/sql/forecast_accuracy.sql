WITH kept AS (
    SELECT run_id, business_unit AS unit, rolling14_forward AS actual, prediction
    FROM forecast_log
    WHERE business_unit IS NOT NULL AND date_key IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id, business_unit, date_key)
)
SELECT run_id, unit, count(*) AS pairs,
       avg(abs(prediction - actual)) AS mae,
       sqrt(avg(pow(prediction - actual, 2))) AS rmse,
       if(min(actual) < max(actual), 1 - avg(pow(prediction - actual, 2)) / var_pop(actual), NULL)
           AS r2
FROM kept
WHERE actual IS NOT NULL AND isfinite(prediction)
GROUP BY run_id, unit
