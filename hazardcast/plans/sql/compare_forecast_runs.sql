WITH kept AS (
    SELECT *, business_unit AS unit, date_key AS day
    FROM forecast_log
    WHERE business_unit IS NOT NULL AND date_key IS NOT NULL AND isfinite(prediction)
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id, business_unit, date_key)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unit, day ORDER BY run_at DESC, run_id DESC) AS place
    FROM kept
)
SELECT a.unit, a.day, a.run_id, a.rolling14_forward AS actual, a.prediction,
       abs(a.prediction - a.rolling14_forward) AS absolute_error,
       b.run_id AS earlier_run_id,
       b.prediction AS earlier_prediction,
       abs(b.prediction - a.rolling14_forward) AS earlier_error,
       abs(a.prediction - b.prediction) AS gap
FROM ranked a
LEFT JOIN ranked b ON b.unit = a.unit AND b.day = a.day AND b.place = 2
WHERE a.place = 1
