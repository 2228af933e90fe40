-- uses: feature_values
WITH extremes AS (
    SELECT unit, feature, min(value) AS lowest, max(value) AS highest
    FROM feature_values
    GROUP BY ALL
)
SELECT unit, feature,
       CAST(CASE
           WHEN lowest = highest THEN 0
           WHEN value = highest THEN 9
           ELSE 10 * (value - lowest) // (highest - lowest)
       END AS INTEGER) AS bin_no,
       lowest, highest, count(*) AS frequency
FROM feature_values
JOIN extremes USING (unit, feature)
WHERE value IS NOT NULL
GROUP BY ALL
