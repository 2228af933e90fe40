-- uses: parse_trial_log
SELECT model_type, count(*) AS trials, avg(r2) AS r2_mean, stddev_samp(r2) AS r2_stddev,
       min(r2) AS r2_min,
       quantile_cont(r2, 0.25) AS r2_q1,
       quantile_cont(r2, 0.5) AS r2_median,
       quantile_cont(r2, 0.75) AS r2_q3,
       max(r2) AS r2_max
FROM parse_trial_log
WHERE r2 IS NOT NULL
GROUP BY ROLLUP (model_type)
HAVING count(*) > 0
