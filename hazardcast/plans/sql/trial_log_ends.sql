-- uses: parse_trial_log
SELECT 'head' AS log_end, CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS place,
       * EXCLUDE (predictor_count)
FROM parse_trial_log
QUALIFY place <= 20
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY line_id DESC) AS INTEGER) AS place,
       * EXCLUDE (predictor_count)
FROM parse_trial_log
QUALIFY place <= 20
