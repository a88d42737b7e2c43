-- Grid text and its integer reading.
SELECT resultId, grid AS raw_grid, CAST(trunc(TRY_CAST(NULLIF(CAST(grid AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS grid FROM results
