-- The non-empty subsets of the search's nine predictors, numbered from the largest.
WITH subsets AS (
    SELECT [p FOR p IN range(1, 10) IF (mask >> (p - 1)) & 1 = 1] AS places
    FROM range(1, 512) masks(mask)
)
SELECT CAST(row_number() OVER (ORDER BY len(places) DESC, places) AS INTEGER) AS subset_no,
       list_select([
           'weekday',
           'incidents_prev3', 'incidents_prev7', 'incidents_prev15', 'incidents_prev30',
           'observations_prev3', 'observations_prev7', 'observations_prev15', 'observations_prev30'
       ], places) AS names
FROM subsets
