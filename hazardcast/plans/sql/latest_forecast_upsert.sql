SELECT business_unit AS unit, date_key AS day, entry_id, run_id, model_type, prediction
FROM forecast_log
WHERE business_unit IS NOT NULL AND date_key IS NOT NULL AND isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY business_unit, date_key ORDER BY run_at DESC, run_id DESC, entry_id DESC
) = 1
