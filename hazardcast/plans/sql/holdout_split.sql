-- uses: feature_table
WITH shuffled AS (
    SELECT unit, day, count(*) OVER (PARTITION BY unit) AS n,
           row_number() OVER (
               PARTITION BY unit ORDER BY md5('9|' || unit || '|' || strftime(day, '%Y-%m-%d')), day
           ) AS place
    FROM feature_table
    WHERE incidents_prev45 IS NOT NULL AND incidents_next14 IS NOT NULL
)
SELECT unit, day, 'test' AS side, CAST(NULL AS INTEGER) AS fold
FROM shuffled
WHERE place <= ceil(n / 5)
UNION ALL
SELECT unit, day, 'train', CAST(ntile(3) OVER (PARTITION BY unit ORDER BY place) AS INTEGER)
FROM shuffled
WHERE place > ceil(n / 5)
