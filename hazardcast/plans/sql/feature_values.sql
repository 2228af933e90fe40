-- One row per numeric cell of the feature table, empty cells included.
-- uses: feature_table
SELECT unit, day, feature, CAST(value AS BIGINT) AS value
FROM feature_table
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (unit, day))))
